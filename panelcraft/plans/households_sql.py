"""Reference SQL (DuckDB) of the household analyses and the split of the coverage change."""

from panelcraft.plans.quality_sql import CURRENT_PERSON_RECORDS

HOUSEHOLD_COVERAGE = f"""
WITH households AS (
  SELECT year, serial, count(*) AS household_size,
         CASE WHEN bool_and(coalesce(hcovany = 2, false)) THEN 'all'
              WHEN bool_and(coalesce(hcovany = 1, false)) THEN 'none'
              WHEN bool_or(hcovany = 2) AND bool_or(hcovany = 1) THEN 'split' ELSE 'unknown' END AS kind
  FROM ({CURRENT_PERSON_RECORDS}) GROUP BY year, serial
)
SELECT year, household_size, count(*) AS n_households,
       count(*) FILTER (kind = 'all') AS n_all_insured, count(*) FILTER (kind = 'split') AS n_split,
       count(*) FILTER (kind = 'none') AS n_none_insured, count(*) FILTER (kind = 'unknown') AS n_unknown
FROM households GROUP BY ALL
"""

COVERAGE_CHANGE_DECOMPOSITION = """
WITH totals AS (
  SELECT count(*) FILTER (year = 2008) AS a, count(*) FILTER (year = 2018) AS b FROM persons
), ages AS (
  SELECT age, count(*) FILTER (year = 2008) / any_value(a) AS share_2008,
         count(*) FILTER (year = 2018) / any_value(b) AS share_2018,
         100.0 * count(*) FILTER (year = 2008 AND hcovany = 2) / nullif(count(*) FILTER (year = 2008), 0) AS pct_2008,
         100.0 * count(*) FILTER (year = 2018 AND hcovany = 2) / nullif(count(*) FILTER (year = 2018), 0) AS pct_2018
  FROM persons, totals WHERE year IN (2008, 2018) AND a > 0 AND b > 0 GROUP BY age
)
SELECT *, (share_2018 - share_2008) * (coalesce(pct_2008, pct_2018) + coalesce(pct_2018, pct_2008)) / 2 AS mix_effect,
       (coalesce(pct_2018, pct_2008) - coalesce(pct_2008, pct_2018)) * (share_2008 + share_2018) / 2 AS rate_effect
FROM ages
"""

HOUSEHOLDS_SQL = {
    "household_coverage": HOUSEHOLD_COVERAGE,
    "coverage_change_decomposition": COVERAGE_CHANGE_DECOMPOSITION,
}
