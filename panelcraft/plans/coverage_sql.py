"""Reference SQL (DuckDB) for the national coverage analyses.

Written in the long form: count, total, filter, lag and join as separate
steps, so they check the one-aggregate Spark plans independently.  Tables
are the views ``persons``, ``extract_releases``, ``state_codes`` and
``code_labels``.
"""

OTHER_COVERAGE_FLAG = """
SELECT *,
       CAST(CASE WHEN hcovany = 2 AND hinscare = 1 AND hinscaid = 1 THEN 1
                 WHEN NOT (hcovany = 2 AND hinscare = 1 AND hinscaid = 1) THEN 0 END AS INTEGER)
         AS healthcare_other
FROM persons
"""

SAMPLE_SIZE_BY_YEAR = """
SELECT year,
       CASE WHEN count(age) = count(*) THEN avg(age) END AS avg_age,
       count(*) AS n
FROM persons
GROUP BY year
"""

COVERAGE_COUNTS = """
WITH counted AS (
  SELECT year, hcovany AS raw_code, count(*) AS n FROM persons GROUP BY year, hcovany
)
SELECT year,
       CASE WHEN raw_code = 1 THEN '3' WHEN raw_code IS NOT NULL THEN '2' END AS hcovany,
       n
FROM counted
"""

COVERAGE_COUNTS_LABELED = f"""
SELECT year, hcovany,
       CASE WHEN hcovany = '3' THEN 'No coverage' WHEN hcovany = '2' THEN 'With coverage' END
         AS coverage_label,
       n
FROM ({COVERAGE_COUNTS}) c
"""

COVERAGE_CHANGE = f"""
WITH counts AS ({COVERAGE_COUNTS}),
named AS (
  SELECT year,
         CASE WHEN hcovany = '3' THEN 'no insurance'
              WHEN hcovany = '2' THEN 'with insurance' END AS hcovany,
         n
  FROM counts
),
totals AS (SELECT year, count(*) AS total_n FROM persons GROUP BY year),
joined AS (
  SELECT n.year, n.hcovany, n.n, t.total_n, CAST(n.n AS DOUBLE) / t.total_n AS pct_of_total
  FROM named n JOIN totals t ON n.year IS NOT DISTINCT FROM t.year
)
SELECT year, hcovany, n,
       n - lag(n) OVER w AS n_change,
       CAST(n - lag(n) OVER w AS DOUBLE) / NULLIF(lag(n) OVER w, 0) * 100 AS pct_n_change,
       total_n, pct_of_total,
       pct_of_total - lag(pct_of_total) OVER w AS pct_of_total_change
FROM joined
WINDOW w AS (PARTITION BY hcovany ORDER BY year)
"""

MEDICAID_SHARE = """
WITH program AS (
  SELECT year, count(*) AS n_medicaid FROM persons WHERE hinscaid = 2 GROUP BY year
), insured AS (
  SELECT year, count(*) AS n FROM persons WHERE hcovany = 2 GROUP BY year
)
SELECT i.year, i.n, p.n_medicaid, CAST(p.n_medicaid AS DOUBLE) / i.n AS pct_medicaid_hcovany
FROM insured i JOIN program p ON i.year IS NOT DISTINCT FROM p.year
"""

MEDICARE_SHARE = """
WITH program AS (
  SELECT year, count(*) AS n_medicare FROM persons WHERE hinscare = 2 GROUP BY year
), insured AS (
  SELECT year, count(*) AS n FROM persons WHERE hcovany = 2 GROUP BY year
)
SELECT i.year, i.n, p.n_medicare, CAST(p.n_medicare AS DOUBLE) / i.n AS pct_medicare_hcovany
FROM insured i JOIN program p ON i.year IS NOT DISTINCT FROM p.year
"""

OTHER_COVERAGE_COUNTS = f"""
SELECT year, healthcare_other, count(*) AS n_other
FROM ({OTHER_COVERAGE_FLAG}) f
GROUP BY year, healthcare_other
"""

OTHER_SHARE = """
WITH other AS (
  SELECT year, count(*) AS n_other FROM persons
  WHERE hcovany = 2 AND hinscare = 1 AND hinscaid = 1 GROUP BY year
), insured AS (
  SELECT year, count(*) AS n FROM persons WHERE hcovany = 2 GROUP BY year
)
SELECT i.year, i.n, o.n_other, CAST(o.n_other AS DOUBLE) / i.n AS pct_other_hcovany
FROM insured i JOIN other o ON i.year IS NOT DISTINCT FROM o.year
"""

COVERAGE_COMPOSITION = f"""
SELECT a.year, a.pct_medicaid_hcovany, b.pct_medicare_hcovany, c.pct_other_hcovany
FROM ({MEDICAID_SHARE}) a
JOIN ({MEDICARE_SHARE}) b ON a.year IS NOT DISTINCT FROM b.year
JOIN ({OTHER_SHARE}) c ON a.year IS NOT DISTINCT FROM c.year
"""

SENIOR_SHARE = """
WITH seniors AS (SELECT year, count(*) AS k FROM persons WHERE age >= 65 GROUP BY year),
totals AS (SELECT year, count(*) AS t FROM persons GROUP BY year)
SELECT s.year, CAST(s.k AS DOUBLE) / t.t * 100 AS pct_over_65
FROM seniors s JOIN totals t ON s.year IS NOT DISTINCT FROM t.year
"""

SENIOR_COVERAGE = f"""
WITH insured AS (
  SELECT year, count(*) AS k FROM persons WHERE age >= 65 AND hcovany = 2 GROUP BY year
), seniors AS (SELECT year, count(*) AS t FROM persons WHERE age >= 65 GROUP BY year)
SELECT i.year, CAST(i.k AS DOUBLE) / s.t * 100 AS pct_over_65_insured, sh.pct_over_65
FROM insured i
JOIN seniors s ON i.year IS NOT DISTINCT FROM s.year
JOIN ({SENIOR_SHARE}) sh ON i.year IS NOT DISTINCT FROM sh.year
"""

AGE_CUTOFF_MIX = """
SELECT CAST(age AS VARCHAR) AS flag_col,
       CASE WHEN hcovany = 2 THEN
              CASE WHEN hinscaid = 2 THEN 'Medicaid'
                   WHEN hinscaid IS NOT NULL THEN
                     CASE WHEN hinscare = 2 THEN 'Medicare'
                          WHEN hinscare IS NOT NULL THEN 'Other' END
              END
            WHEN hcovany IS NOT NULL THEN 'Uninsured' END AS insurance_type,
       count(*) AS n
FROM persons
WHERE age IN (64, 65)
GROUP BY ALL
"""

UNINSURED_BY_AGE = """
WITH a18 AS (SELECT age, count(*) AS k FROM persons WHERE year = 2018 AND hcovany = 1 GROUP BY age),
a08 AS (SELECT age, count(*) AS k FROM persons WHERE year = 2008 AND hcovany = 1 GROUP BY age)
SELECT a18.age, a18.k AS sum_no_care_2018, a08.k AS sum_no_care_2008
FROM a18 JOIN a08 ON a18.age IS NOT DISTINCT FROM a08.age
"""

COVERAGE_WHITE = """
WITH rows_in AS (SELECT * FROM persons WHERE race = 1),
sub AS (SELECT year, count(*) AS sub_n FROM rows_in WHERE hcovany = 2 GROUP BY year),
tot AS (SELECT year, count(*) AS total_n FROM rows_in GROUP BY year)
SELECT s.year, 2 AS hcovany, s.sub_n, t.total_n, CAST(s.sub_n AS DOUBLE) / t.total_n AS frac_covered
FROM sub s JOIN tot t ON s.year IS NOT DISTINCT FROM t.year
"""

COVERAGE_NONWHITE = """
WITH rows_in AS (SELECT * FROM persons WHERE race != 1),
sub AS (SELECT year, count(*) AS sub_n FROM rows_in WHERE hcovany = 2 GROUP BY year),
tot AS (SELECT year, count(*) AS total_n FROM rows_in GROUP BY year)
SELECT s.year, 2 AS hcovany, s.sub_n, t.total_n, CAST(s.sub_n AS DOUBLE) / t.total_n AS frac_covered
FROM sub s JOIN tot t ON s.year IS NOT DISTINCT FROM t.year
"""

COVERAGE_BY_AGE = """
SELECT age, count(*) AS n, count(*) FILTER (WHERE hcovany = 2) AS n_insured,
       CAST(count(*) FILTER (WHERE hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_insured
FROM persons GROUP BY age
"""

UNINSURED_BY_AGE_YEAR = """
SELECT year, age, count(*) AS n, count(*) FILTER (WHERE hcovany = 1) AS n_uninsured,
       CAST(count(*) FILTER (WHERE hcovany = 1) AS DOUBLE) / count(*) * 100 AS pct_uninsured
FROM persons GROUP BY year, age
"""

PROGRAM_OVERLAP_BY_YEAR = """
WITH combos AS (
  SELECT year, hinscaid, hinscare, count(*) AS n FROM persons WHERE hcovany = 2
  GROUP BY year, hinscaid, hinscare
), insured AS (SELECT year, count(*) AS t FROM persons WHERE hcovany = 2 GROUP BY year)
SELECT c.year, c.hinscaid, c.hinscare, c.n, CAST(c.n AS DOUBLE) / i.t * 100 AS pct_of_insured
FROM combos c JOIN insured i ON c.year IS NOT DISTINCT FROM i.year
"""

# Queries of this module that the SQL above states, by name.
COVERAGE_SQL = {
    "other_coverage_flag": OTHER_COVERAGE_FLAG,
    "sample_size_by_year": SAMPLE_SIZE_BY_YEAR,
    "coverage_counts": COVERAGE_COUNTS,
    "coverage_counts_labeled": COVERAGE_COUNTS_LABELED,
    "coverage_change": COVERAGE_CHANGE,
    "medicaid_share": MEDICAID_SHARE,
    "medicare_share": MEDICARE_SHARE,
    "other_coverage_counts": OTHER_COVERAGE_COUNTS,
    "other_share": OTHER_SHARE,
    "coverage_composition": COVERAGE_COMPOSITION,
    "senior_share": SENIOR_SHARE,
    "senior_coverage": SENIOR_COVERAGE,
    "age_cutoff_mix": AGE_CUTOFF_MIX,
    "uninsured_by_age": UNINSURED_BY_AGE,
    "coverage_white": COVERAGE_WHITE,
    "coverage_nonwhite": COVERAGE_NONWHITE,
    "coverage_by_age": COVERAGE_BY_AGE,
    "uninsured_by_age_year": UNINSURED_BY_AGE_YEAR,
    "program_overlap_by_year": PROGRAM_OVERLAP_BY_YEAR,
}

# Percent insured per survey year and total-income band; NULL income and
# persons not asked for it are bands of their own.
COVERAGE_SQL["coverage_by_income_band"] = """
WITH banded AS (
  SELECT year, hcovany,
         CASE WHEN inctot = 9999999 THEN 'not applicable'
              WHEN inctot < 20000 THEN 'under 20000'
              WHEN inctot < 50000 THEN '20000 to 49999'
              WHEN inctot < 100000 THEN '50000 to 99999'
              WHEN inctot IS NOT NULL THEN '100000 and over' END AS income_band
  FROM persons
)
SELECT year, income_band, count(*) AS n, count(*) FILTER (WHERE hcovany = 2) AS n_insured,
       CAST(count(*) FILTER (WHERE hcovany = 2) AS DOUBLE) / count(*) * 100 AS pct_insured
FROM banded GROUP BY year, income_band
"""

# Per year and age with insured persons: percent of the insured reporting
# Medicaid, Medicare and both.
COVERAGE_SQL["coverage_by_program_age_year"] = """
SELECT year, age, count(*) AS n_insured,
       CAST(count(*) FILTER (WHERE hinscaid = 2) AS DOUBLE) / count(*) * 100 AS pct_medicaid,
       CAST(count(*) FILTER (WHERE hinscare = 2) AS DOUBLE) / count(*) * 100 AS pct_medicare,
       CAST(count(*) FILTER (WHERE hinscaid = 2 AND hinscare = 2) AS DOUBLE) / count(*) * 100
         AS pct_both
FROM persons WHERE hcovany = 2 GROUP BY year, age
"""
