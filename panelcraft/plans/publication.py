"""Deliveries enter the current person table only after they pass their checks."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcraft.operators.joins import sized_join
from panelcraft.operators.versions import latest_by_key
from panelcraft.plans.quality import VERSION_ORDER
from panelcraft.session import cut_lineage
from panelcraft.sources.extract import first_failed_check
from panelcraft.sources.store import publish_together, read_published
from panelcraft.sources.tables import PERSON_COLUMNS

#: Folder of the published tables: ``current``, ``held`` and ``deliveries``.
FOLDER = "checked_deliveries"


def check_deliveries(persons: DataFrame, releases: DataFrame) -> DataFrame:
    """``release_id, status, reasons, n_rows`` of every release found in either table.

    ``reasons`` lists the checks that fail: the release is unknown, its rows are not as
    many as declared, a row belongs to another survey year, or a row is invalid by the
    rules of the extract's ingest.  A release with reasons is held, any other published.
    """
    arrived = persons.groupBy("release_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(first_failed_check()).alias("invalid"),
    )
    known = releases.select("release_id", F.col("year").alias("due_year"), "declared_rows", F.lit(True).alias("known"))
    n_rows = F.coalesce("rows", F.lit(0))
    failed = {
        "unknown release": F.col("known").isNull(),
        "row count": F.col("declared_rows") != n_rows,
        "wrong year": (F.col("first_year") != F.col("due_year")) | (F.col("last_year") != F.col("due_year")),
        "invalid row": F.col("invalid") > 0,
    }
    reasons = F.array_compact(F.array(*[F.when(test, F.lit(name)) for name, test in failed.items()]))
    return arrived.join(known, "release_id", "full").select(
        "release_id",
        F.when(F.size(reasons) == 0, "published").otherwise("held").alias("status"),
        reasons.alias("reasons"),
        n_rows.alias("n_rows"),
    )


def publish_checked_deliveries(
    spark: SparkSession, persons: DataFrame, releases: DataFrame, folder: str
) -> DataFrame:
    """Store the current records of all deliveries that pass, and hold the others back whole.

    ``persons`` holds every row delivered so far.  Where a delivery is held, the latest
    published version of its records stands.  The current table, the held rows with their
    reasons and the status of every delivery change together: a stopped run leaves the
    former ones readable.  Each run checks all deliveries anew, so a held one is published
    once it passes.  Returns the statuses, with each delivery's rows in the current table.
    """
    target = os.path.join(folder, FOLDER)
    checked = cut_lineage(check_deliveries(persons, releases))
    passed = checked.where("status = 'published'").select("release_id")
    accepted = sized_join(persons.select(*PERSON_COLUMNS), passed, "release_id", "left_semi")
    current = cut_lineage(latest_by_key(accepted, "rec_id", VERSION_ORDER).select(*PERSON_COLUMNS))
    refused = checked.where("status = 'held'").select("release_id", "reasons")
    held = sized_join(persons.select(*PERSON_COLUMNS), refused, "release_id")
    counts = current.groupBy("release_id").agg(F.count(F.lit(1)).alias("n_current"))
    deliveries = checked.join(counts, "release_id", "left").fillna(0, ["n_current"])
    publish_together(spark, {"current": current, "held": held, "deliveries": deliveries}, target)
    return read_published(spark, target, "deliveries")
