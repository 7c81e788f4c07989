"""The whole study from one run: figures, panel and regression table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.plans import codes, coverage, models, panel, states
from panelcraft.plans.quality import current_person_records
from panelcraft.session import cut_lineage
from panelcraft.sources.extract import validate
from panelcraft.sources.store import publish_together, read_published
from panelcraft.sources.tables import PERSON_COLUMNS


def figure_points(cells: DataFrame, map_values: DataFrame) -> DataFrame:
    """``figure, series, x, y``: every plotted point of the fourteen figures.

    ``cells`` is the coverage cell table and ``map_values`` the states' start, end and
    change.  A figure of one line has no series; points without an x or y are left out.
    """

    def points(figure: int, rows: DataFrame, x: str, y: str, series: Column | None = None) -> DataFrame:
        name = F.lit(None) if series is None else series
        return rows.select(
            F.lit(figure).alias("figure"),
            name.cast("string").alias("series"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
        )

    change = coverage.coverage_change(cells).where(F.col("hcovany") == codes.STATUS_NAMES[codes.FIGURE_INSURED])
    shares = coverage.coverage_composition(cells)
    by_age = coverage.uninsured_by_age(cells)
    other = coverage.other_coverage_counts(cells).where("healthcare_other = 1")
    parts = [
        points(1, coverage.sample_size_by_year(cells), "year", "n"),
        points(2, change, "year", "pct_of_total"),
        points(3, coverage.coverage_counts(cells), "year", "n", F.col("hcovany")),
        *[points(4, shares, "year", c, F.lit(c)) for c in shares.columns if c != "year"],
        points(5, coverage.senior_coverage(cells), "year", "pct_over_65"),
        points(6, coverage.age_cutoff_mix(cells), "flag_col", "n", F.col("insurance_type")),
        *[points(7, by_age, "age", f"sum_no_care_{y}", F.lit(str(y))) for y in (codes.START_YEAR, codes.END_YEAR)],
        points(8, coverage.coverage_white(cells), "year", "frac_covered"),
        points(9, coverage.coverage_nonwhite(cells), "year", "frac_covered"),
        *[points(10 + i, map_values, "fips", c) for i, c in enumerate(("pct_start", "pct_end", "pct_diff"))],
        points(13, map_values, "pct_start", "pct_diff", F.col("fips")),
        points(14, other, "year", "n_other"),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result.where("x IS NOT NULL AND y IS NOT NULL")


def study_report_job(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Run the study on checked, current records and store its tables together.

    Rows that fail a check are set aside with its name; of the others, each record's
    latest version counts.  The points, the panel, the regression table and the rows set
    aside are published as one version under ``<folder>/study``, so that readers never
    see tables of two runs; a rerun takes the place of the former version.  Returns the
    points.
    """
    path = os.path.join(folder, "study")
    checked = validate(persons)
    records = cut_lineage(current_person_records(checked.where("failed_check IS NULL").select(*PERSON_COLUMNS)))
    cells = cut_lineage(coverage.coverage_cells(records))
    change = cut_lineage(states.state_coverage_change(records))
    study_panel = cut_lineage(panel.state_year_panel(records))
    tables = {
        "figure_points": figure_points(cells, states.state_map_values(change)),
        "state_year_panel": study_panel,
        "regression_table": models.regression_table(spark, study_panel),
        "failed_rows": checked.where("failed_check IS NOT NULL"),
    }
    publish_together(spark, tables, path)
    return read_published(spark, path, "figure_points")
