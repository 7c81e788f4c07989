"""Reference SQL (DuckDB) for the delivery and data-quality checks."""

from panelcraft.plans.panel_sql import panel_query

DISTINCT_PERSON_ROWS = "SELECT DISTINCT * FROM persons"

CURRENT_PERSON_RECORDS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at DESC, release_id DESC) AS rn
  FROM persons
) WHERE rn = 1
"""

CURRENT_STATE_YEAR_PANEL = panel_query(
    "SELECT * FROM state_year_panel", persons=f"({CURRENT_PERSON_RECORDS})"
)

CORRECTION_AUDIT = """
WITH versions AS (SELECT DISTINCT * FROM persons),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at, release_id) AS first_rank,
         row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at DESC, release_id DESC) AS last_rank,
         count(*) OVER (PARTITION BY rec_id) AS versions,
         min(loaded_at) OVER (PARTITION BY rec_id) AS first_loaded_at,
         max(loaded_at) OVER (PARTITION BY rec_id) AS last_loaded_at
  FROM versions
), f AS (SELECT * FROM ranked WHERE first_rank = 1),
l AS (SELECT * FROM ranked WHERE last_rank = 1)
SELECT f.rec_id, f.versions, f.first_loaded_at, f.last_loaded_at,
       list_filter([
         CASE WHEN f.age IS DISTINCT FROM l.age THEN 'age' END,
         CASE WHEN f.educ IS DISTINCT FROM l.educ THEN 'educ' END,
         CASE WHEN f.hcovany IS DISTINCT FROM l.hcovany THEN 'hcovany' END,
         CASE WHEN f.hinscaid IS DISTINCT FROM l.hinscaid THEN 'hinscaid' END,
         CASE WHEN f.hinscare IS DISTINCT FROM l.hinscare THEN 'hinscare' END,
         CASE WHEN f.inctot IS DISTINCT FROM l.inctot THEN 'inctot' END,
         CASE WHEN f.marst IS DISTINCT FROM l.marst THEN 'marst' END,
         CASE WHEN f.pernum IS DISTINCT FROM l.pernum THEN 'pernum' END,
         CASE WHEN f.perwt IS DISTINCT FROM l.perwt THEN 'perwt' END,
         CASE WHEN f.race IS DISTINCT FROM l.race THEN 'race' END,
         CASE WHEN f.serial IS DISTINCT FROM l.serial THEN 'serial' END,
         CASE WHEN f.sex IS DISTINCT FROM l.sex THEN 'sex' END,
         CASE WHEN f.statefip IS DISTINCT FROM l.statefip THEN 'statefip' END,
         CASE WHEN f.year IS DISTINCT FROM l.year THEN 'year' END
       ], lambda x: x IS NOT NULL) AS changed_columns
FROM f JOIN l ON f.rec_id = l.rec_id
WHERE f.versions >= 2
"""

LATE_ROW_SUMMARY = """
SELECT r.year, r.kind, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(p.loaded_at) - epoch_us(r.published_at) > CAST(365 AS BIGINT) * 86400 * 1000000)
         AS n_late,
       CAST(max(epoch_us(p.loaded_at) - epoch_us(r.published_at)) AS DOUBLE) / (86400 * 1e6)
         AS max_delay_days
FROM persons p JOIN extract_releases r ON p.release_id = r.release_id
GROUP BY r.year, r.kind
"""

RELEASE_RECONCILIATION = """
WITH loaded AS (
  SELECT release_id, count(*) AS loaded_rows FROM persons GROUP BY release_id
), distinct_rows AS (
  SELECT release_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM persons) GROUP BY release_id
), per AS (
  SELECT l.release_id, l.loaded_rows, d.distinct_rows
  FROM loaded l JOIN distinct_rows d ON l.release_id = d.release_id
), known AS (
  SELECT r.release_id, r.year, r.kind, r.declared_rows,
         coalesce(p.loaded_rows, 0) AS loaded_rows, coalesce(p.distinct_rows, 0) AS distinct_rows
  FROM extract_releases r LEFT JOIN per p ON r.release_id = p.release_id
)
SELECT release_id, year, kind, declared_rows, loaded_rows, distinct_rows,
       loaded_rows - distinct_rows AS repeated_rows,
       CASE WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN declared_rows = loaded_rows THEN 'ok' ELSE 'mismatch' END AS status
FROM known
UNION ALL
SELECT NULL, NULL, NULL, NULL, CAST(sum(loaded_rows) AS BIGINT), CAST(sum(distinct_rows) AS BIGINT),
       CAST(sum(loaded_rows) - sum(distinct_rows) AS BIGINT), 'orphan'
FROM per WHERE release_id NOT IN (SELECT release_id FROM extract_releases)
HAVING count(*) > 0
"""

SOURCE_FILE_MANIFEST = """
WITH stats AS (
  SELECT source_file, count(*) AS n, count(DISTINCT rec_id) AS n_records,
         min(year) AS min_year, max(year) AS max_year,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM persons GROUP BY source_file
), uniq AS (
  SELECT source_file, count(*) AS d FROM (SELECT DISTINCT * FROM persons) GROUP BY source_file
)
SELECT s.source_file, s.n, s.n_records, s.n - u.d AS n_repeated, s.min_year, s.max_year,
       s.first_loaded_at, s.last_loaded_at
FROM stats s JOIN uniq u ON s.source_file = u.source_file
"""

CODE_FREQUENCIES = """
WITH values_of AS (
  SELECT 'sex' AS variable, sex AS code FROM persons
  UNION ALL SELECT 'marst', marst FROM persons
  UNION ALL SELECT 'race', race FROM persons
  UNION ALL SELECT 'educ', educ FROM persons
  UNION ALL SELECT 'hcovany', hcovany FROM persons
  UNION ALL SELECT 'hinscaid', hinscaid FROM persons
  UNION ALL SELECT 'hinscare', hinscare FROM persons
), counted AS (SELECT variable, code, count(*) AS n FROM values_of GROUP BY variable, code),
book AS (
  SELECT variable, code,
         min(regexp_replace(label, '^\\s+|\\s+$', '', 'g') COLLATE "binary") AS label
  FROM code_labels GROUP BY variable, code
)
SELECT c.variable, c.code, c.n, b.label, b.label IS NOT NULL AS in_codebook
FROM counted c LEFT JOIN book b ON c.variable = b.variable AND c.code = b.code
"""

INGEST_PERSON_EXTRACT = """
SELECT * FROM persons
WHERE year BETWEEN 2008 AND 2018
  AND (age IS NULL OR age >= 0)
  AND (hcovany IS NULL OR hcovany IN (1, 2))
  AND (hinscaid IS NULL OR hinscaid IN (1, 2))
  AND (hinscare IS NULL OR hinscare IN (1, 2))
"""

COVERAGE_COUNTS_STREAM = """
SELECT year, hcovany, count(*) AS n
FROM (SELECT DISTINCT rec_id, release_id, year, hcovany FROM persons)
GROUP BY year, hcovany
"""

DELIVERY_CODE_DRIFT = """
WITH rows_of AS (SELECT DISTINCT * FROM persons),
values_of AS (
  SELECT release_id, year, unnest([
    {'name': 'statefip', 'code': statefip}, {'name': 'sex', 'code': sex}, {'name': 'marst', 'code': marst},
    {'name': 'race', 'code': race}, {'name': 'educ', 'code': educ}, {'name': 'hcovany', 'code': hcovany},
    {'name': 'hinscaid', 'code': hinscaid}, {'name': 'hinscare', 'code': hinscare}]) AS v
  FROM rows_of
),
counted AS (SELECT release_id, year, v.name AS column_name, v.code AS code, count(*) AS c FROM values_of GROUP BY ALL),
of_year AS (SELECT year, column_name, code, sum(c) AS all_c FROM counted GROUP BY ALL),
deliveries AS (SELECT release_id, year, column_name, sum(c) AS n FROM counted GROUP BY ALL),
every AS (
  SELECT d.release_id, d.year, d.column_name, y.code, d.n::DOUBLE AS n, coalesce(k.c, 0)::DOUBLE AS c,
         y.all_c::DOUBLE AS all_c, (sum(y.all_c) OVER (PARTITION BY d.release_id, d.year, d.column_name))::DOUBLE AS all_n
  FROM deliveries d JOIN of_year y USING (year, column_name)
  LEFT JOIN counted k ON k.release_id = d.release_id AND k.year = d.year AND k.column_name = d.column_name
    AND k.code IS NOT DISTINCT FROM y.code
)
SELECT release_id, year, column_name, any_value(n)::BIGINT AS n, any_value(all_n - n)::BIGINT AS n_rest,
       CASE WHEN any_value(all_n - n) > 0 THEN sum(abs(c / n - (all_c - c) / nullif(all_n - n, 0))) / 2 END AS distance,
       CASE WHEN any_value(all_n - n) > 0 THEN sum((c - n * all_c / all_n) ** 2 / (n * all_c / all_n)
         + (all_c - c - (all_n - n) * all_c / all_n) ** 2 / nullif((all_n - n) * all_c / all_n, 0)) END AS chi_square,
       count(*) - 1 AS df,
       CASE WHEN any_value(all_n - n) > 0
         THEN first(code ORDER BY c * all_n - all_c * n DESC, code ASC NULLS LAST) END AS main_code
FROM every GROUP BY release_id, year, column_name
"""

PUBLISH_CHECKED_DELIVERIES = """
WITH arrived AS (
  SELECT release_id, count(*) AS n_rows, list(DISTINCT year) AS years,
         bool_or(NOT (year BETWEEN 2008 AND 2018 AND coalesce(age, 0) >= 0 AND coalesce(hcovany, 1) IN (1, 2)
           AND coalesce(hinscaid, 1) IN (1, 2) AND coalesce(hinscare, 1) IN (1, 2))) AS invalid
  FROM persons GROUP BY release_id
),
checked AS (
  SELECT coalesce(a.release_id, r.release_id) AS release_id, coalesce(n_rows, 0) AS n_rows,
         list_filter([
           CASE WHEN r.release_id IS NULL THEN 'unknown release' END,
           CASE WHEN r.declared_rows <> coalesce(n_rows, 0) THEN 'row count' END,
           CASE WHEN r.release_id IS NOT NULL AND years <> [r.year] THEN 'wrong year' END,
           CASE WHEN invalid THEN 'invalid row' END], lambda x: x IS NOT NULL) AS reasons
  FROM arrived a FULL JOIN extract_releases r ON a.release_id = r.release_id
),
accepted AS (SELECT p.* FROM persons p JOIN checked c ON p.release_id = c.release_id AND len(c.reasons) = 0),
current AS (
  SELECT release_id FROM accepted
  QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at DESC, release_id DESC) = 1
)
SELECT release_id, CASE WHEN len(reasons) = 0 THEN 'published' ELSE 'held' END AS status, reasons, n_rows,
       (SELECT count(*) FROM current k WHERE k.release_id = c.release_id) AS n_current
FROM checked c
"""

QUALITY_SQL = {
    "publish_checked_deliveries": PUBLISH_CHECKED_DELIVERIES,
    "delivery_code_drift": DELIVERY_CODE_DRIFT,
    "distinct_person_rows": DISTINCT_PERSON_ROWS,
    "current_person_records": CURRENT_PERSON_RECORDS,
    "current_state_year_panel": CURRENT_STATE_YEAR_PANEL,
    "correction_audit": CORRECTION_AUDIT,
    "late_row_summary": LATE_ROW_SUMMARY,
    "release_reconciliation": RELEASE_RECONCILIATION,
    "source_file_manifest": SOURCE_FILE_MANIFEST,
    "code_frequencies": CODE_FREQUENCIES,
    "ingest_person_extract": INGEST_PERSON_EXTRACT,
    "person_ingest_stream": DISTINCT_PERSON_ROWS,
    "coverage_counts_stream": COVERAGE_COUNTS_STREAM,
}
