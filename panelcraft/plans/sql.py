"""All reference SQL (DuckDB) of the analyses, by analysis name.

Each statement reads the views ``persons``, ``extract_releases``,
``state_codes`` and ``code_labels`` and states the analysis's result
independently of the Spark plan, for tests.  Analyses whose result needs
a numeric routine SQL lacks (regressions, t quantiles) have no entry.
"""

from panelcraft.plans.coverage import FIGURE_RESULTS
from panelcraft.plans.coverage_sql import COVERAGE_SQL
from panelcraft.plans.households_sql import HOUSEHOLDS_SQL
from panelcraft.plans.panel_sql import PANEL_SQL
from panelcraft.plans.quality_sql import QUALITY_SQL
from panelcraft.plans.revisions_sql import REVISIONS_SQL
from panelcraft.plans.states_sql import STATES_SQL


def _figures_job_sql() -> str:
    parts = [
        f"SELECT '{name}' AS table_name, count(*) AS rows FROM ({COVERAGE_SQL[name]}) t"
        for name in FIGURE_RESULTS
    ]
    return "\nUNION ALL\n".join(parts)


def reference_sql() -> dict[str, str]:
    out: dict[str, str] = {}
    for part in (COVERAGE_SQL, STATES_SQL, PANEL_SQL, QUALITY_SQL, REVISIONS_SQL, HOUSEHOLDS_SQL):
        out.update(part)
    out["coverage_figures_job"] = _figures_job_sql()
    return out
