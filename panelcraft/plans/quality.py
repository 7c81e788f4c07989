"""Delivery and data-quality checks of the person extract.

The person table is delivered in releases (a main release per year in
batches, plus one correction release per year) and loaded file by file.
These analyses find repeats, corrections, late loads, unknown codes and
delivery-count mismatches.

Rows equal in ``(rec_id, release_id)`` are copies of each other, so a
person row's identity is that pair: distinct whole rows are distinct pairs.
Counting distinct rows is therefore a two-level count (pairs first, then
the group), each level combined map-side, so a hot release or file is
reduced before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.joins import sized_join
from panelcraft.operators.versions import distinct_rows, latest_by_key, version_changes
from panelcraft.plans import codes
from panelcraft.plans.panel import state_year_panel

ROW_IDENTITY = ["rec_id", "release_id"]
VERSION_ORDER = ["loaded_at", "release_id"]
# Person columns whose change a correction may carry.
SURVEY_COLUMNS = [
    "year",
    "serial",
    "pernum",
    "statefip",
    "perwt",
    "sex",
    "age",
    "marst",
    "race",
    "educ",
    "inctot",
    "hcovany",
    "hinscaid",
    "hinscare",
]
SECONDS_PER_DAY = 86400
LATE_AFTER_DAYS = 365


def distinct_person_rows(persons: DataFrame) -> DataFrame:
    """Person rows with exact repeats removed; corrections are kept."""
    return distinct_rows(persons, ROW_IDENTITY)


def current_person_records(persons: DataFrame) -> DataFrame:
    """One row per rec_id: its latest-loaded version, ties to the larger
    release_id."""
    return latest_by_key(persons, "rec_id", VERSION_ORDER)


# Person columns the state-year panel reads.
PANEL_INPUT_COLUMNS = [
    "year", "statefip", "perwt", "sex", "age", "marst", "race", "educ", "inctot",
    "hcovany", "hinscaid", "hinscare",
]


def current_state_year_panel(persons: DataFrame) -> DataFrame:
    """The state-year panel over current person records.

    Only the columns the panel reads travel through the latest-version
    shuffle.  That picks the same version as over whole rows: versions tied
    on ``(loaded_at, release_id)`` share ``rec_id`` and ``release_id`` and
    are therefore copies.
    """
    needed = ["rec_id", *VERSION_ORDER, *[c for c in PANEL_INPUT_COLUMNS if c not in VERSION_ORDER]]
    return state_year_panel(latest_by_key(persons.select(*needed), "rec_id", VERSION_ORDER))


def correction_audit(persons: DataFrame) -> DataFrame:
    """Records re-issued with two or more versions, and which survey columns
    their latest version changed relative to the earliest."""
    return version_changes(
        persons,
        key="rec_id",
        version="release_id",
        order=VERSION_ORDER,
        compared=SURVEY_COLUMNS,
        time="loaded_at",
    )


def late_row_summary(persons: DataFrame, releases: DataFrame) -> DataFrame:
    """Per release year and kind: matched rows, rows loaded more than a year
    after publication, and the largest delay in days."""
    # Rows of a release mostly share few load times: count them before the join.
    rows = persons.groupBy("release_id", "loaded_at").agg(F.count(F.lit(1)).alias("c"))
    rel = releases.select("release_id", "year", "kind", "published_at")
    joined = sized_join(rows, rel, "release_id", "inner")
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("published_at")
    late_us = LATE_AFTER_DAYS * SECONDS_PER_DAY * 1_000_000
    return joined.groupBy("year", "kind").agg(
        F.sum("c").alias("n"),
        F.sum(F.when(delay_us > F.lit(late_us), F.col("c")).otherwise(0)).alias("n_late"),
        (F.max(delay_us).cast("double") / F.lit(SECONDS_PER_DAY * 1e6)).alias(
            "max_delay_days"
        ),
    )


def release_reconciliation(persons: DataFrame, releases: DataFrame) -> DataFrame:
    """Declared versus loaded rows per release, plus one row for orphans."""
    pairs = persons.groupBy("release_id", "rec_id").agg(F.count(F.lit(1)).alias("c"))
    loaded = pairs.groupBy("release_id").agg(
        F.sum("c").alias("loaded_rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    rel = releases.select(
        "release_id", "year", "kind", "declared_rows", F.lit(True).alias("__known")
    )
    # One full outer join of the per-release counts with the releases, then
    # one aggregate: each known release is its own group and all orphan
    # releases fall into a single group, so persons is read once.
    joined = rel.join(loaded, "release_id", "full_outer")
    known = F.col("__known").isNotNull()
    rows = joined.groupBy(
        F.when(known, F.col("release_id")).alias("release_id"),
        "year",
        "kind",
        "declared_rows",
        known.alias("known"),
    ).agg(
        F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("long").alias("loaded_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
    )
    status = (
        F.when(~F.col("known"), F.lit("orphan"))
        .when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == F.col("loaded_rows"), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return rows.select(
        "release_id",
        "year",
        "kind",
        "declared_rows",
        "loaded_rows",
        "distinct_rows",
        (F.col("loaded_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        status.alias("status"),
    )


def source_file_manifest(persons: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct records, repeated rows, year range
    and load-time range."""
    # The releases of one record in one file are few: their set combines
    # map-side, so this level needs a single exchange.
    per_record = persons.groupBy("source_file", "rec_id").agg(
        F.count(F.lit(1)).alias("c"),
        F.size(F.collect_set("release_id")).cast("long").alias("v"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per_record.groupBy("source_file").agg(
        F.sum("c").alias("n"),
        F.count(F.lit(1)).alias("n_records"),
        (F.sum("c") - F.sum("v")).alias("n_repeated"),
        F.min("min_year").alias("min_year"),
        F.max("max_year").alias("max_year"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )


def _trimmed(column: str):
    return F.regexp_replace(F.col(column), r"^\s+|\s+$", "")


def codebook(code_labels: DataFrame) -> DataFrame:
    """One label per (variable, code): white space trimmed, the smallest by
    binary comparison where several exist."""
    return code_labels.groupBy("variable", "code").agg(
        F.min(_trimmed("label")).alias("label")
    )


def code_frequencies(persons: DataFrame, code_labels: DataFrame) -> DataFrame:
    """Rows per value of each coded column, decoded with the codebook.

    The coded columns are unpivoted with ``stack`` and counted in one
    aggregate (partial counts per map task); only the counted values meet
    the codebook.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in codes.CODED_COLUMNS)
    stacked = persons.selectExpr(
        f"stack({len(codes.CODED_COLUMNS)}, {pairs}) as (variable, code)"
    )
    counts = stacked.groupBy("variable", "code").agg(F.count(F.lit(1)).alias("n"))
    labels = codebook(code_labels)
    joined = sized_join(counts, labels, ["variable", "code"], "left")
    return joined.select(
        "variable",
        F.col("code").cast("int").alias("code"),
        "n",
        "label",
        F.col("label").isNotNull().alias("in_codebook"),
    )


def delivery_code_drift(persons: DataFrame) -> DataFrame:
    """How far each delivery's mix of codes departs from the year's other deliveries.

    One row per delivery (release and year) and coded column, over distinct rows; NULL is
    a code of its own.  ``distance`` is the share of rows that would have to change their
    code for both mixes to agree, ``chi_square`` with ``df`` tests whether they do, and
    ``main_code`` is the code most over-represented in the delivery (the smallest of
    equals).  The three are NULL for a year's only delivery.

    Codes that a delivery lacks need no rows of their own: only their number of rows
    counts, which is what the delivery's codes leave of the year.  Counts are compared as
    whole numbers, so equal shares tie exactly.
    """
    columns = ["statefip", *codes.CODED_COLUMNS]
    counts = (
        distinct_rows(persons, ROW_IDENTITY)
        .unpivot(["release_id", "year"], columns, "column_name", "code")
        .groupBy("year", "column_name", "release_id", "code")
        .agg(F.count(F.lit(1)).cast("decimal(19,0)").alias("c"))
    )
    # One row per delivery, column and code from here on.
    of_year, of_delivery = ["year", "column_name"], ["year", "column_name", "release_id"]

    def total(*keys):
        return F.sum("c").over(Window.partitionBy(*keys)).cast("decimal(19,0)")

    c, n, all_c, all_n = (F.col(name) for name in ("c", "n", "all_c", "all_n"))
    compared = (
        counts.withColumn("all_c", total(*of_year, "code"))
        .withColumn("all_n", total(*of_year))
        .withColumn("n", total(*of_delivery))
        .withColumn("first", F.row_number().over(Window.partitionBy(*of_year, "code").orderBy("release_id")) == 1)
        .withColumn("df", F.count_if("first").over(Window.partitionBy(*of_year)) - 1)
        # The difference of both shares, times n * (all_n - n).
        .withColumn("excess", c * all_n - all_c * n)
    )
    excess = F.col("excess")
    drift = compared.groupBy("release_id", "year", "column_name").agg(
        F.first("n").alias("n"),
        F.first("all_n").alias("all_n"),
        F.first("df").alias("df"),
        (F.first("all_n") - F.sum("all_c")).cast("double").alias("lacking"),
        F.sum(F.abs(excess)).cast("double").alias("gaps"),
        F.sum(excess.cast("double") * excess.cast("double") / all_c.cast("double")).alias("squares"),
        F.max(F.struct("excess", F.col("code").isNotNull().alias("known"), (-F.col("code")).alias("code"))).alias("main"),
    )
    own, rest = n.cast("double"), (all_n - n).cast("double")
    has_rest, lacking = rest > 0, F.col("lacking")
    return drift.select(
        "release_id",
        "year",
        "column_name",
        n.cast("long").alias("n"),
        (all_n - n).cast("long").alias("n_rest"),
        F.when(has_rest, F.try_divide(F.col("gaps") + own * lacking, 2 * own * rest)).alias("distance"),
        F.when(has_rest, F.try_divide(F.col("squares") + own * own * lacking, own * rest)).alias("chi_square"),
        "df",
        F.when(has_rest, -F.col("main.code")).alias("main_code"),
    )
