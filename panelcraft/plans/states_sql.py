"""Reference SQL (DuckDB) for the state-level coverage analyses."""

STATE_YEAR_COVERAGE_COUNTS = """
SELECT statefip, year, hcovany, count(*) AS n FROM persons GROUP BY statefip, year, hcovany
"""

STATE_COVERAGE_CHANGE = """
WITH counts AS (
  SELECT statefip, year, hcovany, count(*) AS sub_n FROM persons
  WHERE year = 2008 OR year = 2018 GROUP BY statefip, year, hcovany
), shares AS (
  SELECT statefip, year, hcovany,
         CAST(sub_n AS DOUBLE) / sum(sub_n) OVER (PARTITION BY statefip, year) * 100 AS pct_tot
  FROM counts
), insured AS (
  SELECT statefip AS fips, year, pct_tot,
         pct_tot - lag(pct_tot) OVER (PARTITION BY statefip ORDER BY year) AS pct_diff
  FROM shares WHERE hcovany = 2
), end_rows AS (SELECT fips, pct_diff FROM insured WHERE year = 2018)
SELECT i.fips, i.year, i.pct_tot, e.pct_diff
FROM insured i JOIN end_rows e ON i.fips IS NOT DISTINCT FROM e.fips
"""

STATE_MAP_VALUES = f"""
WITH change AS ({STATE_COVERAGE_CHANGE})
SELECT e.fips, s.pct_tot AS pct_start, e.pct_tot AS pct_end, e.pct_diff
FROM (SELECT * FROM change WHERE year = 2018) e
LEFT JOIN (SELECT * FROM change WHERE year = 2008) s ON e.fips IS NOT DISTINCT FROM s.fips
"""

STATE_CONVERGENCE = f"""
WITH pts AS (
  SELECT pct_tot AS x, pct_diff AS y FROM ({STATE_COVERAGE_CHANGE}) c
  WHERE year = 2008 AND pct_tot IS NOT NULL AND pct_diff IS NOT NULL
)
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept
FROM pts
"""

COVERAGE_BY_REGION_YEAR = """
SELECT s.census_region, p.year, count(*) AS n,
       count(*) FILTER (WHERE p.hcovany = 2) AS n_insured,
       CAST(count(*) FILTER (WHERE p.hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_insured
FROM persons p JOIN state_codes s ON p.statefip = s.statefip
GROUP BY s.census_region, p.year
"""

UNKNOWN_STATE_CODES = """
SELECT p.statefip, p.year, count(*) AS n
FROM persons p
WHERE NOT EXISTS (SELECT 1 FROM state_codes s WHERE s.statefip = p.statefip)
GROUP BY p.statefip, p.year
"""

STATE_CHANGE_MAPS_JOB = f"""
SELECT m.fips, s.state_abbr, regexp_replace(s.state_name, '^\\s+|\\s+$', '', 'g') AS state_name,
       m.pct_start, m.pct_end, m.pct_diff
FROM ({STATE_MAP_VALUES}) m LEFT JOIN state_codes s ON m.fips = s.statefip
"""

WEIGHTED_COVERAGE_BY_STATE_YEAR = """
SELECT statefip, year, count(*) AS n_weighted,
       sum(CASE WHEN hcovany = 2 THEN perwt ELSE 0 END) / sum(perwt) * 100 AS pct_insured_weighted,
       CAST(count(*) FILTER (WHERE hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_insured
FROM persons WHERE perwt IS NOT NULL
GROUP BY statefip, year
"""

COVERAGE_BY_STATE_AGE_BAND = """
SELECT statefip, year,
       CASE WHEN age IS NULL THEN NULL
            WHEN age BETWEEN 0 AND 18 THEN '0-18'
            WHEN age BETWEEN 19 AND 25 THEN '19-25'
            WHEN age BETWEEN 26 AND 64 THEN '26-64'
            WHEN age >= 65 THEN '65+' END AS age_band,
       count(*) AS n, count(*) FILTER (WHERE hcovany = 2) AS n_insured,
       CAST(count(*) FILTER (WHERE hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_insured
FROM persons
GROUP BY ALL
"""

STATES_SQL = {
    "weighted_coverage_by_state_year": WEIGHTED_COVERAGE_BY_STATE_YEAR,
    "coverage_by_state_age_band": COVERAGE_BY_STATE_AGE_BAND,
    "state_year_coverage_counts": STATE_YEAR_COVERAGE_COUNTS,
    "state_coverage_change": STATE_COVERAGE_CHANGE,
    "state_map_values": STATE_MAP_VALUES,
    "state_convergence": STATE_CONVERGENCE,
    "coverage_by_region_year": COVERAGE_BY_REGION_YEAR,
    "unknown_state_codes": UNKNOWN_STATE_CODES,
    "state_change_maps_job": STATE_CHANGE_MAPS_JOB,
}

# Per state: least-squares slope of percent insured on year over the years
# with an insured person, and its classical standard error.
STATES_SQL["state_coverage_trend"] = """
WITH cells AS (
  SELECT statefip AS fips, year,
         CAST(count(*) FILTER (WHERE hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_tot
  FROM persons GROUP BY statefip, year
  HAVING count(*) FILTER (WHERE hcovany = 2) > 0
), fit AS (
  SELECT fips, regr_count(pct_tot, year) AS n, min(year) AS first_year, max(year) AS last_year,
         regr_slope(pct_tot, year) AS slope, regr_sxx(pct_tot, year) AS sxx,
         regr_syy(pct_tot, year) AS syy, regr_sxy(pct_tot, year) AS sxy
  FROM cells GROUP BY fips
)
SELECT fips, n AS n_years, first_year, last_year,
       CASE WHEN n >= 2 AND sxx > 0 THEN slope END AS pct_points_per_year,
       CASE WHEN n >= 3 AND sxx > 0
            THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2) / sxx) END AS slope_std_error
FROM fit
"""

# Per state and year with insured persons: insured persons reporting both
# programs, and their percent of the insured.
STATES_SQL["state_program_overlap"] = """
SELECT statefip AS fips, year, count(*) AS n_insured,
       count(*) FILTER (WHERE hinscaid = 2 AND hinscare = 2) AS n_both,
       CAST(count(*) FILTER (WHERE hinscaid = 2 AND hinscare = 2) AS DOUBLE) / count(*) * 100
         AS pct_both
FROM persons WHERE hcovany = 2 GROUP BY statefip, year
"""

# Per census region: percent insured in 2008 and 2018 and the change.
STATES_SQL["region_coverage_change"] = f"""
WITH r AS ({COVERAGE_BY_REGION_YEAR})
SELECT census_region,
       max(pct_insured) FILTER (WHERE year = 2008) AS pct_start,
       max(pct_insured) FILTER (WHERE year = 2018) AS pct_end,
       max(pct_insured) FILTER (WHERE year = 2018) - max(pct_insured) FILTER (WHERE year = 2008)
         AS pct_diff
FROM r WHERE year IN (2008, 2018) GROUP BY census_region
"""

# Per state and year: percent insured among persons coded white and among the
# other race codes (NULL race in neither), and the gap.
STATES_SQL["coverage_gap_by_race_state"] = """
WITH g AS (
  SELECT statefip AS fips, year,
         count(*) FILTER (WHERE race = 1) AS n_white,
         count(*) FILTER (WHERE race = 1 AND hcovany = 2) AS n_white_insured,
         count(*) FILTER (WHERE race <> 1) AS n_other,
         count(*) FILTER (WHERE race <> 1 AND hcovany = 2) AS n_other_insured
  FROM persons GROUP BY statefip, year
)
SELECT fips, year, n_white, n_other,
       CAST(n_white_insured AS DOUBLE) / nullif(n_white, 0) * 100 AS pct_white_insured,
       CAST(n_other_insured AS DOUBLE) / nullif(n_other, 0) * 100 AS pct_other_insured,
       CAST(n_white_insured AS DOUBLE) / nullif(n_white, 0) * 100
         - CAST(n_other_insured AS DOUBLE) / nullif(n_other, 0) * 100 AS gap
FROM g
"""
