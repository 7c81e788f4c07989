"""Reference SQL (DuckDB) of the revision analyses."""

COVERAGE_VINTAGES = """
WITH ends AS (SELECT DISTINCT year(loaded_at) AS as_of_year FROM persons),
standing AS (
  SELECT as_of_year, rec_id, arg_max({'year': p.year, 'hcovany': hcovany}, (loaded_at, release_id)) AS v
  FROM ends JOIN persons p ON year(loaded_at) <= as_of_year
  GROUP BY ALL
), shares AS (
  SELECT as_of_year, v.year AS year, count(*) AS n, count(*) FILTER (v.hcovany = 2) AS n_insured
  FROM standing GROUP BY ALL
)
SELECT *, 100.0 * n_insured / n AS pct_insured,
       pct_insured - lag(100.0 * n_insured / n) OVER (PARTITION BY year ORDER BY as_of_year) AS revision
FROM shares
"""

RELEASE_EFFECT_CHECK = """
WITH versions AS (SELECT DISTINCT rec_id, release_id, loaded_at, statefip, year, hcovany FROM persons),
cut AS (SELECT release_id AS cut FROM extract_releases WHERE kind = 'correction'),
sets AS (
  SELECT cut, 'after' AS side, v.* FROM cut, versions v
  UNION ALL
  SELECT cut, 'before', v.* FROM cut, versions v WHERE release_id <> cut
), current AS (
  SELECT * FROM sets
  QUALIFY row_number() OVER (PARTITION BY cut, side, rec_id ORDER BY loaded_at DESC, release_id DESC) = 1
), changed AS (
  SELECT DISTINCT cut, rec_id FROM current WHERE side = 'after' AND release_id = cut
), cells AS (
  SELECT cut, statefip, year,
         count(DISTINCT rec_id) FILTER (rec_id IN (SELECT c.rec_id FROM changed c WHERE c.cut = current.cut)) AS n_changed,
         count(*) FILTER (side = 'before') AS n_before, count(*) FILTER (side = 'after') AS n_after,
         count(*) FILTER (side = 'before' AND hcovany = 2) AS hits_before,
         count(*) FILTER (side = 'after' AND hcovany = 2) AS hits_after
  FROM current GROUP BY ALL
)
SELECT cut AS release_id, statefip, year, n_changed, n_before, n_after,
       100.0 * nullif(hits_before, 0) / n_before AS pct_before, 100.0 * nullif(hits_after, 0) / n_after AS pct_after,
       100.0 * nullif(hits_after, 0) / n_after - 100.0 * nullif(hits_before, 0) / n_before AS pct_pt_change
FROM cells WHERE n_changed > 0
"""

REVISIONS_SQL = {
    "coverage_vintages": COVERAGE_VINTAGES,
    "release_effect_check": RELEASE_EFFECT_CHECK,
}
