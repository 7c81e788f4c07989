"""Jobs that compute results and store them as tables.

Each job writes under a folder it is given and replaces its tables whole on
a rerun.  Intermediate results that several stored tables share are cut
from their lineage with ``checkpoint()`` (into the session's shared
checkpoint folder), so a lost executor recomputes from the checkpoint and
not from the person extract.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcraft.plans import codes, coverage, models, panel, states
from panelcraft.operators.joins import sized_join
from panelcraft.operators.versions import shuffled_by_key
from panelcraft.plans.quality import PANEL_INPUT_COLUMNS, VERSION_ORDER
from panelcraft.session import cut_lineage
from panelcraft.sources.store import (
    overwrite_partitions,
    read_stored,
    table_exists,
    write_table,
)
from panelcraft.sources.tables import PERSON_COLUMNS


def _stored_counts(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    parts = [
        read_stored(spark, os.path.join(folder, name)).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")
        )
        for name in names
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# Largest number of stored tables written at the same time by one job.
PARALLEL_WRITES = 8


def _write_all(tables: dict[str, DataFrame], folder: str) -> None:
    """Write independent tables under ``folder``, submitting their Spark jobs
    from a few threads so that small writes share the cluster instead of
    queueing one after another."""
    with ThreadPoolExecutor(max_workers=min(PARALLEL_WRITES, len(tables))) as pool:
        done = [
            pool.submit(write_table, df, os.path.join(folder, name))
            for name, df in tables.items()
        ]
        for future in done:
            future.result()


def coverage_figures_job(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Store the fourteen national figure results from one pass over persons.

    The persons are reduced once to the coverage cell table, which is
    checkpointed; every figure is then a small aggregate of the checkpoint.
    Returns one row per stored table with its row count.
    """
    cells = cut_lineage(coverage.coverage_cells(persons))
    names = list(coverage.FIGURE_RESULTS)
    _write_all(
        {name: coverage.FIGURE_RESULTS[name](cells) for name in names}, folder
    )
    return _stored_counts(spark, folder, names)


def store_state_year_panel(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Build the panel, replace the stored panel with it, and return the
    stored table."""
    path = os.path.join(folder, "state_year_panel")
    write_table(panel.state_year_panel(persons), path)
    return read_stored(spark, path, panel.PANEL_COLUMNS)


def regression_table_job(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Build and store the panel, fit the six models on the stored panel and
    store their comparison table."""
    stored = store_state_year_panel(spark, persons, folder).cache()
    table = models.regression_table(spark, stored)
    path = os.path.join(folder, "regression_table")
    write_table(table, path)
    stored.unpersist()
    return read_stored(spark, path, table.columns)


def state_change_maps_job(
    spark: SparkSession, persons: DataFrame, state_codes: DataFrame, folder: str
) -> DataFrame:
    """Store the labelled per-state map table, the convergence line and the
    convergence band points; return the labelled map table."""
    change = cut_lineage(states.state_coverage_change(persons))
    labelled = states.labelled_state_map(states.state_map_values(change), state_codes)
    _write_all(
        {
            "state_change_map": labelled,
            "state_convergence": states.state_convergence(change),
            "convergence_band": states.convergence_band(spark, change),
        },
        folder,
    )
    return read_stored(spark, os.path.join(folder, "state_change_map"), labelled.columns)


# ------------------------------------------------------ current records

# Number of hash buckets of rec_id within each home year of the stored
# current-record table.  An upsert rewrites only the (home year, bucket)
# partitions that hold the records it delivers.
CURRENT_BUCKETS = 16


def _bucket(column: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(column)), F.lit(buckets)).cast("int")


def _partition_filter(pairs: list[tuple]) -> F.Column | None:
    """A filter on the partition columns that keeps the listed
    (home_year, bucket) partitions; Spark prunes the others at planning."""
    by_year: dict = {}
    for year, bucket in pairs:
        by_year.setdefault(year, []).append(bucket)
    cond = None
    for year, buckets in by_year.items():
        term = (F.col("home_year") == F.lit(year)) & F.col("bucket").isin(sorted(buckets))
        cond = term if cond is None else cond | term
    return cond


def upsert_current_records(
    spark: SparkSession, delivery: DataFrame, path: str, buckets: int = CURRENT_BUCKETS
) -> DataFrame:
    """Merge a delivery into the stored current-record table at ``path``.

    The table is partitioned by ``home_year`` (the survey year of a record's
    version when it was first stored) and a hash bucket of ``rec_id``.  A
    record never leaves its home partition, so each record is stored once,
    and a delivery rewrites only the partitions holding its records: a
    correction release for one survey year touches only that year's buckets,
    however many records it corrects.

    1. One scan of the stored ``rec_id`` column (the partition columns come
       from the folder names) finds the home partitions of re-delivered
       records; new records go to the partition of their earliest delivered
       year.  The list of partitions is at most years times buckets long.
    2. Those partitions are read whole, merged with the delivery (latest
       ``loaded_at`` wins, ties to the larger ``release_id``; a record keeps
       its stored home) and checkpointed, so the rewrite never reads the
       files it replaces.  A first load reads no stored files and is written
       directly.
    3. Only those partitions are overwritten.

    The merge is idempotent and independent of delivery order or grouping.
    """
    incoming = delivery.select(*PERSON_COLUMNS).withColumn("bucket", _bucket("rec_id", buckets))
    home_first = F.struct(F.lit(1).alias("stored_first"), F.col("year").alias("home"))
    candidates = incoming.withColumn("__home", home_first)
    exists = table_exists(spark, path)
    if exists:
        stored = read_stored(spark, path)
        # Stored records the delivery re-delivers, found by a semi-join that
        # broadcasts the delivered keys when they are few (a map-only scan
        # of one column) and shuffles otherwise.
        holding = sized_join(
            stored.select("rec_id", "bucket", "home_year"),
            incoming.select("rec_id", "bucket").distinct(),
            ["rec_id", "bucket"],
            "left_semi",
        )
        # Each delivered record's partition: its stored home, or for a new
        # record the partition of its earliest delivered year.
        stored_home = F.struct(F.lit(0).alias("s"), F.col("home_year"))
        delivered_year = F.struct(F.lit(1).alias("s"), F.col("year").alias("home_year"))
        homes = (
            holding.select("rec_id", "bucket", stored_home.alias("h"))
            .unionByName(incoming.select("rec_id", "bucket", delivered_year.alias("h")))
            .groupBy("rec_id", "bucket")
            .agg(F.min("h").alias("h"))
        )
        touched = (
            homes.select(F.col("h.home_year").alias("home_year"), "bucket").distinct().collect()
        )
        existing = stored.where(_partition_filter([(r[0], r[1]) for r in touched]))
        kept = existing.select(
            *PERSON_COLUMNS,
            "bucket",
            F.struct(F.lit(0).alias("stored_first"), F.col("home_year").alias("home")).alias(
                "__home"
            ),
        )
        candidates = kept.unionByName(candidates.select(*kept.columns))
    rest = [c for c in PERSON_COLUMNS if c not in VERSION_ORDER and c != "rec_id"]
    packed = F.struct(*[F.col(c) for c in VERSION_ORDER + rest])
    # One reduction per rec_id: the winning version, and the stored home if the
    # record has one (stored_first = 0 sorts first).  Shuffled first, so that
    # whole rows are sorted once and not before the shuffle too.
    winners = shuffled_by_key(candidates, "rec_id", "bucket").groupBy("rec_id", "bucket").agg(
        F.max(packed).alias("__v"), F.min("__home").alias("__home")
    )
    merged = winners.select(
        "rec_id",
        "__v.*",
        F.col("__home.home").alias("home_year"),
        "bucket",
    ).select(*PERSON_COLUMNS, "home_year", "bucket")
    if exists:
        # The rewrite replaces partitions it reads from: cut the lineage first.
        merged = cut_lineage(merged)
    overwrite_partitions(merged, path, ["home_year", "bucket"])
    return read_stored(spark, path, PERSON_COLUMNS)


# ------------------------------------------------- incremental panel

# Columns that tell the rows of one delivery from those of another.
_ROW_IDENTITY = ["rec_id", "release_id", "loaded_at", *PANEL_INPUT_COLUMNS]
# A release's rows within one delivery: their number and two sums of row hashes.
_PART = ["part_rows", "part_high", "part_low"]

# Additive statistics per delivered part of a (statefip, year) cell; the panel's
# counts and strict means are sums of these over parts.
_CONTRIBUTION_COUNTS = [
    "n",
    "n_insured",
    "n_white",
    "n_married",
    "n_19_25",
    "n_22_25",
    "n_male",
    "n_college",
    "n_65",
    "n_medicaid",
    "n_medicare",
    "n_working",
    "n_low_income",
    "n_perwt",
    "n_inc",
]
_CONTRIBUTION_SUMS = ["sum_perwt", "sum_inc"]


def _contributions(delivery: DataFrame) -> DataFrame:
    """Per release, state and year: additive counts and sums, and the release's part."""
    age, ins = F.col("age"), F.col("hcovany") == codes.INSURED
    working = (age > codes.WORKING_AGE_ABOVE) & (age < codes.WORKING_AGE_BELOW)
    row_hash = F.xxhash64(*_ROW_IDENTITY)
    release = F.coalesce(F.col("release_id").cast("string"), F.lit("")).alias("release")
    cells = delivery.groupBy(release, "statefip", "year").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(ins).alias("n_insured"),
        F.count_if(F.col("race") == codes.WHITE).alias("n_white"),
        F.count_if(F.col("marst") < codes.MARRIED_BELOW).alias("n_married"),
        F.count_if((age >= 19) & (age < 26)).alias("n_19_25"),
        F.count_if((age >= 22) & (age < 26)).alias("n_22_25"),
        F.count_if(F.col("sex") == codes.MALE).alias("n_male"),
        F.count_if(F.col("educ") == codes.COLLEGE_FOUR_YEARS).alias("n_college"),
        F.count_if(age == codes.SENIOR_AGE).alias("n_65"),
        F.count_if(ins & (F.col("hinscaid") == codes.HAS_PROGRAM)).alias("n_medicaid"),
        F.count_if(ins & (F.col("hinscare") == codes.HAS_PROGRAM)).alias("n_medicare"),
        F.count_if(working).alias("n_working"),
        F.count_if(working & (F.col("inctot") < codes.LOW_INCOME_BELOW)).alias(
            "n_low_income"
        ),
        F.count("perwt").alias("n_perwt"),
        F.count("inctot").alias("n_inc"),
        F.sum("perwt").alias("sum_perwt"),
        F.sum(F.col("inctot").cast("double")).alias("sum_inc"),
        F.sum(F.shiftright(row_hash, 32)).alias("high"),
        F.sum(row_hash.bitwiseAND(0xFFFFFFFF)).alias("low"),
    )
    whole = Window.partitionBy("release")
    sums = [F.sum(c).over(whole).alias(name) for name, c in zip(_PART, ("n", "high", "low"))]
    return cells.select("*", *sums).drop("high", "low")


def _known_contributions(ledger: DataFrame) -> DataFrame:
    """The ledger's rows with every part of a release counted once.

    A part delivered again has the same rows and sums, and is one part.  A release that
    came in parts and then whole has one part that is the sum of all others, which is
    left out.
    """
    parts = ledger.select("release", *_PART).distinct()
    release = Window.partitionBy("release")
    others_too = F.count(F.lit(1)).over(release) > 2
    for c in _PART:
        others_too = others_too & (F.col(c) * 2 == F.sum(c).over(release))
    whole = parts.withColumn("whole", others_too).where("whole").drop("whole")
    rows = ledger.drop("delivery").dropDuplicates(["release", *_PART, "statefip", "year"])
    return rows.join(whole, ["release", *_PART], "left_anti")


def _cells_from_contributions(contrib: DataFrame) -> DataFrame:
    summed = contrib.groupBy("statefip", "year").agg(
        *[F.sum(c).alias(c) for c in _CONTRIBUTION_COUNTS + _CONTRIBUTION_SUMS]
    )
    return summed.select(
        "statefip",
        "year",
        *[c for c in _CONTRIBUTION_COUNTS if c not in ("n_perwt", "n_inc")],
        F.when(F.col("n_perwt") == F.col("n"), F.col("sum_perwt") / F.col("n")).alias(
            "avg_wt"
        ),
        F.when(F.col("n_inc") == F.col("n"), F.col("sum_inc") / F.col("n")).alias(
            "avg_inc"
        ),
    )


def refresh_panel(spark: SparkSession, delivery: DataFrame, folder: str) -> DataFrame:
    """Apply a delivery to the stored panel in ``folder``.

    1. The delivery is reduced to the cell statistics of each release, in one pass, and
       added to a ledger of deliveries.  It is named by its content, so a delivery that
       comes again, or after a stop, replaces its own entry.  Rows of a release may come
       in any number of deliveries, which add up.
    2. Only states that the delivery touches are recomputed, from the whole ledger; their
       lags need every year of the state.
    3. The stored table, partitioned by state, keeps every cell of a state
       (those without an insured row too), so each touched state has rows
       and its partition is always replaced: cells that stopped qualifying
       disappear from the panel.  Every other stored row stays as it was.
       The panel is the stored cells that have an insured row.

    A repeat is recognised if each release's rows come as in an earlier delivery, or all
    at once after they came in parts.  Copies of a row within a delivery count.
    """
    ledger_path = os.path.join(folder, "panel_deliveries")
    panel_path = os.path.join(folder, "state_year_panel_incremental")
    new = cut_lineage(_contributions(delivery))
    parts = new.select("release", *_PART).distinct()
    content = parts.agg(F.count(F.lit(1)), F.sum(F.xxhash64("release", *_PART).cast("decimal(38,0)"))).first()
    if content[0]:
        name = f"{content[0]}x{int(content[1]) % 2**64:016x}"
        overwrite_partitions(new.withColumn("delivery", F.lit(name)), ledger_path, ["delivery"])
        known = _known_contributions(read_stored(spark, ledger_path))
        touched = new.select(F.col("statefip").alias("touched")).distinct()
        affected = known.join(touched, F.col("statefip").eqNullSafe(F.col("touched")), "left_semi")
        # Built from the ledger only, never from the panel table it replaces, so it is
        # written without a checkpoint in between.
        rebuilt = panel.features_from_counts(_cells_from_contributions(affected)).select(*panel.PANEL_COLUMNS)
        overwrite_partitions(rebuilt, panel_path, ["statefip"])
    elif not table_exists(spark, panel_path):
        return panel.state_year_panel(delivery)
    stored = read_stored(spark, panel_path, panel.PANEL_COLUMNS)
    return stored.where(F.col("pct_covered_any").isNotNull())
