"""Structured Streaming over arriving person extract files.

Both streams read a folder where extract files (Parquet) keep arriving and
keep their progress in a checkpoint folder, so a stopped stream restarts
where it left off: the file source records which files each micro-batch
took, and a batch that was cut short is replayed with the same batch id and
the same files.

Repeats are dropped on the row identity ``(rec_id, release_id)`` without
any state kept in the stream: each micro-batch drops its own repeats, then
keeps only identities no earlier batch stored.  That comparison reads just
the identity columns of the release partitions the batch touches, so the
work grows with the releases a batch delivers, not with everything ever
ingested, and no row is ever dropped for arriving late.  Each batch writes
its rows into partitions tagged with its batch id, replacing them if the
batch is replayed, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.versions import distinct_rows
from panelcraft.sources.store import overwrite_partitions, table_exists
from panelcraft.sources.tables import PERSON_COLUMNS, PERSONS_SCHEMA, conform

ROW_IDENTITY = ["rec_id", "release_id"]
# Partition columns of the stored stream tables.
BATCH_PARTITIONS = ["release_id", "batch_id"]


def source_pattern(path: str) -> str:
    """A path the file stream source accepts for ``path``.

    The source watches a folder or a glob pattern; a single file is turned
    into a pattern that matches exactly that file (its last character as a
    one-character class).
    """
    trimmed = path.rstrip("/")
    if os.path.isfile(trimmed):
        return f"{trimmed[:-1]}[{trimmed[-1]}]"
    return path


def person_stream(
    spark: SparkSession, source: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Arriving person extract files (Parquet) under ``source`` as a typed stream."""
    reader = spark.readStream.schema(PERSONS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_pattern(source))


def new_rows(batch: DataFrame, identities: str, batch_id: int) -> DataFrame:
    """The batch's rows whose identity no earlier batch stored in
    ``identities`` (a table partitioned by release_id and batch_id), one row
    per identity.

    The releases of the batch are a short list; it becomes a partition
    filter, so only those releases' stored identities are read.
    """
    fresh = distinct_rows(batch, ROW_IDENTITY)
    spark = batch.sparkSession
    if not table_exists(spark, identities):
        return fresh
    # The batch has the same releases as its rows without repeats, which are found only once, below.
    releases = [r[0] for r in batch.select("release_id").distinct().collect()]
    if not releases:
        return fresh
    seen = (
        spark.read.parquet(identities)
        .where(F.col("release_id").isin(releases) & (F.col("batch_id") < F.lit(batch_id)))
        .select(*ROW_IDENTITY)
    )
    return fresh.join(seen, ROW_IDENTITY, "left_anti")


def read_person_table(spark: SparkSession, table: str) -> DataFrame:
    """The ingested person table with the person columns and types."""
    return conform(spark.read.parquet(table), PERSONS_SCHEMA).select(*PERSON_COLUMNS)


def _append_new_rows(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            rows = new_rows(batch, table, batch_id).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            )
            overwrite_partitions(rows, table, BATCH_PARTITIONS)
        finally:
            batch.unpersist()

    return write


def start_person_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start appending distinct person rows from ``source`` to ``table``.

    ``table`` is partitioned by release_id and batch_id and is its own
    record of stored identities.  Returns the running ``StreamingQuery``.
    """
    writer = (
        person_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_append_new_rows(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def person_ingest_stream(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Run the ingest stream over what has arrived and return the table."""
    table = os.path.join(folder, "persons_stream")
    query = start_person_ingest(
        spark, source, table, os.path.join(folder, "_checkpoints", "persons_stream")
    )
    query.awaitTermination()
    return read_person_table(spark, table)


def _count_new_rows(table: str):
    identities, parts = f"{table}_identities", f"{table}_batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*ROW_IDENTITY, "year", "hcovany").persist()
        try:
            rows = new_rows(batch, identities, batch_id).persist()
            tag = F.lit(batch_id).cast("long").alias("batch_id")
            overwrite_partitions(rows.select(*ROW_IDENTITY, tag), identities, BATCH_PARTITIONS)
            counts = rows.groupBy("year", "hcovany").agg(F.count(F.lit(1)).alias("n"))
            overwrite_partitions(counts.select("*", tag), parts, ["batch_id"])
            rows.unpersist()
        finally:
            batch.unpersist()
        # The running counts are the sum of every batch's counts: a small
        # table, rewritten whole from the per-batch counts.
        totals = (
            batch.sparkSession.read.parquet(parts)
            .groupBy("year", "hcovany")
            .agg(F.sum("n").cast("long").alias("n"))
        )
        totals.write.mode("overwrite").parquet(table)

    return write


def start_coverage_counts(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Start running counts of distinct person rows per (year, hcovany).

    Beside ``table`` (the current counts) the stream keeps the identities it
    counted and each batch's counts, both tagged with the batch id.
    """
    writer = (
        person_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(_count_new_rows(table))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def coverage_counts_stream(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Run the running-count stream over what has arrived; return the counts."""
    table = os.path.join(folder, "coverage_counts_stream")
    query = start_coverage_counts(
        spark, source, table, os.path.join(folder, "_checkpoints", "coverage_counts_stream")
    )
    query.awaitTermination()
    return spark.read.parquet(table).select("year", "hcovany", "n")
