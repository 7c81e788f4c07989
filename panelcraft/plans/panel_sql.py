"""Reference SQL (DuckDB) for the state-year panel, in the long form: one
table per feature, each counted, totalled, filtered and lagged on its own,
then left-joined to the coverage table on ``(statefip, year)``.

``PANEL_FEATURES_TEMPLATE`` takes the person rows as ``{persons}`` (a table
name or a parenthesised query) so the same text builds the panel over raw
or over current person records.
"""

PANEL_FEATURES_TEMPLATE = """
WITH p AS (SELECT * FROM {persons}),
tot AS (SELECT statefip, year, count(*) AS tot_n FROM p GROUP BY statefip, year),
cov AS (
  SELECT t.statefip, t.year, CAST(c.k AS DOUBLE) / t.tot_n * 100 AS pct_covered_any,
         t.tot_n AS sample_size_n
  FROM tot t
  JOIN (SELECT statefip, year, count(*) AS k FROM p WHERE hcovany = 2 GROUP BY statefip, year) c
    ON t.statefip IS NOT DISTINCT FROM c.statefip AND t.year = c.year
),
panel_coverage AS (
  SELECT statefip, year,
         pct_covered_any - lag(pct_covered_any) OVER w AS pct_covered_any_pct_pt_change,
         pct_covered_any, sample_size_n,
         lag(pct_covered_any) OVER w AS lag_pct_covered_any,
         CAST(CASE WHEN year > 2010 THEN 1 ELSE 0 END AS INTEGER) AS after_2010
  FROM cov WINDOW w AS (PARTITION BY statefip ORDER BY year)
),
white AS (SELECT statefip, year, count(*) AS k FROM p WHERE race = 1 GROUP BY statefip, year),
panel_non_white AS (
  SELECT t.statefip, t.year, t.tot_n - w.k AS n_non_white,
         (1 - CAST(w.k AS DOUBLE) / t.tot_n) * 100 AS pct_non_white
  FROM tot t JOIN white w ON t.statefip IS NOT DISTINCT FROM w.statefip AND t.year = w.year
),
panel_mean_weight AS (
  SELECT statefip, year, CASE WHEN count(perwt) = count(*) THEN avg(perwt) END AS avg_wt
  FROM p GROUP BY statefip, year
),
share_parts AS (
  SELECT statefip, year,
         count(*) FILTER (WHERE marst < 3) AS married,
         count(*) FILTER (WHERE age >= 19 AND age < 26) AS a19,
         count(*) FILTER (WHERE age >= 22 AND age < 26) AS a22,
         count(*) FILTER (WHERE sex = 1) AS male,
         count(*) FILTER (WHERE educ = 10) AS college,
         count(*) FILTER (WHERE age = 65) AS a65
  FROM p GROUP BY statefip, year
),
shares AS (
  SELECT s.statefip, s.year,
         CASE WHEN married > 0 THEN CAST(married AS DOUBLE) / t.tot_n * 100 END AS pct_married_simplified,
         CASE WHEN a19 > 0 THEN CAST(a19 AS DOUBLE) / t.tot_n * 100 END AS pct_is_19_26,
         CASE WHEN a22 > 0 THEN CAST(a22 AS DOUBLE) / t.tot_n * 100 END AS pct_is_22_26,
         CASE WHEN male > 0 THEN CAST(male AS DOUBLE) / t.tot_n * 100 END AS pct_male,
         CASE WHEN college > 0 THEN CAST(college AS DOUBLE) / t.tot_n * 100 END AS pct_college_4_yrs,
         CASE WHEN a65 > 0 THEN CAST(a65 AS DOUBLE) / t.tot_n * 100 END AS pct_65
  FROM share_parts s JOIN tot t ON s.statefip IS NOT DISTINCT FROM t.statefip AND s.year = t.year
),
ins AS (SELECT * FROM p WHERE hcovany = 2),
ins_tot AS (SELECT statefip, year, count(*) AS n FROM ins GROUP BY statefip, year),
caid AS (
  SELECT i.statefip, i.year, CAST(c.k AS DOUBLE) / i.n * 100 AS pct_medicaid_of_any
  FROM ins_tot i
  JOIN (SELECT statefip, year, count(*) AS k FROM ins WHERE hinscaid = 2 GROUP BY statefip, year) c
    ON i.statefip IS NOT DISTINCT FROM c.statefip AND i.year = c.year
),
panel_medicaid AS (
  SELECT statefip, year, pct_medicaid_of_any,
         lag(pct_medicaid_of_any) OVER (PARTITION BY statefip ORDER BY year) AS lag_pct_medicaid_of_any
  FROM caid
),
care AS (
  SELECT i.statefip, i.year, CAST(c.k AS DOUBLE) / i.n * 100 AS pct_medicare_of_any
  FROM ins_tot i
  JOIN (SELECT statefip, year, count(*) AS k FROM ins WHERE hinscare = 2 GROUP BY statefip, year) c
    ON i.statefip IS NOT DISTINCT FROM c.statefip AND i.year = c.year
),
panel_medicare AS (
  SELECT statefip, year, pct_medicare_of_any,
         lag(pct_medicare_of_any) OVER (PARTITION BY statefip ORDER BY year) AS lag_pct_medicare_of_any
  FROM care
),
inc AS (
  SELECT statefip, year, CASE WHEN count(inctot) = count(*) THEN avg(inctot) END AS avg_inc
  FROM p GROUP BY statefip, year
),
panel_lag_income AS (
  SELECT statefip, year, lag(avg_inc) OVER (PARTITION BY statefip ORDER BY year) AS lag_avg_inc
  FROM inc
),
work AS (SELECT * FROM p WHERE age > 25 AND age < 65),
work_tot AS (SELECT statefip, year, count(*) AS n FROM work GROUP BY statefip, year),
low AS (
  SELECT w.statefip, w.year, CAST(l.k AS DOUBLE) / w.n * 100 AS pct_inc_below_20k
  FROM work_tot w
  JOIN (SELECT statefip, year, count(*) AS k FROM work WHERE inctot < 20000 GROUP BY statefip, year) l
    ON w.statefip IS NOT DISTINCT FROM l.statefip AND w.year = l.year
),
panel_low_income AS (
  SELECT statefip, year, pct_inc_below_20k,
         lag(pct_inc_below_20k) OVER (PARTITION BY statefip ORDER BY year) AS lag_pct_inc_below_20k
  FROM low
),
state_year_panel AS (
  SELECT c.statefip, c.year, c.pct_covered_any_pct_pt_change, c.pct_covered_any,
         c.sample_size_n, c.lag_pct_covered_any, c.after_2010,
         nw.n_non_white, nw.pct_non_white, mw.avg_wt, s.pct_married_simplified,
         s.pct_is_19_26, s.pct_is_22_26, s.pct_male, s.pct_college_4_yrs,
         s.pct_is_22_26 * s.pct_college_4_yrs AS interaction_educ_22_26, s.pct_65,
         md.pct_medicaid_of_any, md.lag_pct_medicaid_of_any,
         mc.pct_medicare_of_any, mc.lag_pct_medicare_of_any, li.lag_avg_inc,
         lo.pct_inc_below_20k, lo.lag_pct_inc_below_20k,
         lo.lag_pct_inc_below_20k * md.pct_medicaid_of_any AS interaction_lag_low_inc_medicaid
  FROM panel_coverage c
  LEFT JOIN panel_non_white nw ON c.statefip IS NOT DISTINCT FROM nw.statefip AND c.year = nw.year
  LEFT JOIN panel_mean_weight mw ON c.statefip IS NOT DISTINCT FROM mw.statefip AND c.year = mw.year
  LEFT JOIN shares s ON c.statefip IS NOT DISTINCT FROM s.statefip AND c.year = s.year
  LEFT JOIN panel_medicaid md ON c.statefip IS NOT DISTINCT FROM md.statefip AND c.year = md.year
  LEFT JOIN panel_medicare mc ON c.statefip IS NOT DISTINCT FROM mc.statefip AND c.year = mc.year
  LEFT JOIN panel_lag_income li ON c.statefip IS NOT DISTINCT FROM li.statefip AND c.year = li.year
  LEFT JOIN panel_low_income lo ON c.statefip IS NOT DISTINCT FROM lo.statefip AND c.year = lo.year
)
"""


def panel_query(final_select: str, persons: str = "persons") -> str:
    """The feature tables over ``persons`` followed by ``final_select``."""
    return PANEL_FEATURES_TEMPLATE.format(persons=persons) + final_select


STATE_YEAR_PANEL = panel_query("SELECT * FROM state_year_panel")

PANEL_SQL = {
    "panel_coverage": panel_query("SELECT * FROM panel_coverage"),
    "panel_non_white": panel_query("SELECT * FROM panel_non_white"),
    "panel_mean_weight": panel_query("SELECT * FROM panel_mean_weight"),
    "panel_married": panel_query(
        "SELECT statefip, year, pct_married_simplified FROM shares "
        "WHERE pct_married_simplified IS NOT NULL"
    ),
    "panel_age_19_25": panel_query(
        "SELECT statefip, year, pct_is_19_26 FROM shares WHERE pct_is_19_26 IS NOT NULL"
    ),
    "panel_age_22_25": panel_query(
        "SELECT statefip, year, pct_is_22_26 FROM shares WHERE pct_is_22_26 IS NOT NULL"
    ),
    "panel_male": panel_query(
        "SELECT statefip, year, pct_male FROM shares WHERE pct_male IS NOT NULL"
    ),
    "panel_college": panel_query(
        "SELECT statefip, year, pct_college_4_yrs FROM shares WHERE pct_college_4_yrs IS NOT NULL"
    ),
    "panel_age_65": panel_query(
        "SELECT statefip, year, pct_65 FROM shares WHERE pct_65 IS NOT NULL"
    ),
    "panel_medicaid": panel_query("SELECT * FROM panel_medicaid"),
    "panel_medicare": panel_query("SELECT * FROM panel_medicare"),
    "panel_lag_income": panel_query("SELECT * FROM panel_lag_income"),
    "panel_low_income": panel_query("SELECT * FROM panel_low_income"),
    "panel_interactions": panel_query(
        "SELECT statefip, year, interaction_educ_22_26, interaction_lag_low_inc_medicaid "
        "FROM state_year_panel"
    ),
    "state_year_panel": STATE_YEAR_PANEL,
    "panel_incremental_refresh": STATE_YEAR_PANEL,
    "panel_index_check": panel_query(
        """, keyed AS (SELECT statefip, year, count(*) AS c FROM state_year_panel GROUP BY ALL)
SELECT CAST(coalesce(sum(c), 0) AS BIGINT) AS n_rows,
       count(DISTINCT CASE WHEN statefip IS NOT NULL AND year IS NOT NULL THEN statefip END) AS n_units,
       count(DISTINCT CASE WHEN statefip IS NOT NULL AND year IS NOT NULL THEN year END) AS n_periods,
       count(*) FILTER (WHERE statefip IS NOT NULL AND year IS NOT NULL AND c > 1) AS n_duplicate_keys,
       CAST(coalesce(sum(c) FILTER (WHERE statefip IS NULL OR year IS NULL), 0) AS BIGINT) AS n_null_keys,
       count(*) FILTER (WHERE statefip IS NOT NULL AND year IS NOT NULL AND c > 1) = 0
         AND count(*) FILTER (WHERE statefip IS NOT NULL AND year IS NOT NULL)
             = count(DISTINCT CASE WHEN statefip IS NOT NULL AND year IS NOT NULL THEN statefip END)
               * count(DISTINCT CASE WHEN statefip IS NOT NULL AND year IS NOT NULL THEN year END)
         AS balanced
FROM keyed"""
    ),
}

_PROFILED = [
    "pct_covered_any_pct_pt_change", "pct_covered_any", "sample_size_n",
    "lag_pct_covered_any", "after_2010", "n_non_white", "pct_non_white", "avg_wt",
    "pct_married_simplified", "pct_is_19_26", "pct_is_22_26", "pct_male",
    "pct_college_4_yrs", "interaction_educ_22_26", "pct_65", "pct_medicaid_of_any",
    "lag_pct_medicaid_of_any", "pct_medicare_of_any", "lag_pct_medicare_of_any",
    "lag_avg_inc", "pct_inc_below_20k", "lag_pct_inc_below_20k",
    "interaction_lag_low_inc_medicaid",
]

PANEL_SQL["panel_column_profile"] = panel_query(
    "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS n_non_null, count(*) - count({c}) AS n_null, "
        f"CAST(min({c}) AS DOUBLE) AS min_value, CAST(max({c}) AS DOUBLE) AS max_value, "
        f"avg(CAST({c} AS DOUBLE)) AS mean_value FROM state_year_panel"
        for c in _PROFILED
    )
)

# Survey years each state lacks in the panel: every (state, year) of the
# extract's states and years with no rows, or with rows but none insured.
PANEL_SQL["panel_balance_report"] = """
WITH cells AS (
  SELECT statefip, year, count(*) FILTER (WHERE hcovany = 2) AS n_insured
  FROM persons GROUP BY statefip, year
),
units AS (SELECT DISTINCT statefip FROM cells),
years AS (SELECT DISTINCT year FROM cells)
SELECT u.statefip, y.year,
       CASE WHEN c.year IS NULL THEN 'no rows' ELSE 'no insured rows' END AS reason
FROM units u CROSS JOIN years y
LEFT JOIN cells c ON c.statefip IS NOT DISTINCT FROM u.statefip AND c.year = y.year
WHERE c.year IS NULL OR c.n_insured = 0
"""
