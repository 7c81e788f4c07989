"""How late rows and corrections revise published figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.functions import percent
from panelcraft.operators.joins import merge, sized_join
from panelcraft.operators.series import first_difference, group_lag
from panelcraft.plans import codes
from panelcraft.plans.quality import VERSION_ORDER
from panelcraft.session import cut_lineage


def coverage_vintages(persons: DataFrame) -> DataFrame:
    """Percent insured per survey year as the records stood at every year's end.

    A record's version of one load year counts until the next year in which another
    was loaded.  Each version is thus added once and taken back once, and running sums
    of these changes give all vintages from one pass over the rows.
    """
    version = F.struct(*VERSION_ORDER, "year", "hcovany")
    versions = persons.groupBy("rec_id", F.year("loaded_at").alias("as_of_year")).agg(F.max(version).alias("version"))
    record = Window.partitionBy("rec_id").orderBy("as_of_year")
    following = versions.withColumn("until", F.lead("as_of_year").over(record))
    added = F.struct(F.col("as_of_year").alias("as_of_year"), F.lit(1).alias("n"))
    taken_back = F.struct(F.col("until").alias("as_of_year"), F.lit(-1).alias("n"))
    insured = F.coalesce(codes.insured("version.hcovany"), F.lit(False)).cast("int")
    changes = cut_lineage(
        following.select("version.year", insured.alias("insured"), F.inline(F.array(added, taken_back)))
        .groupBy("as_of_year", "year")
        .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("insured")).alias("n_insured"))
        .where("as_of_year IS NOT NULL")
    )
    years = changes.select("as_of_year").distinct().withColumnRenamed("as_of_year", "end")
    standing = (
        changes.join(F.broadcast(years), F.col("as_of_year") <= F.col("end"))
        .groupBy(F.col("end").alias("as_of_year"), "year")
        .agg(F.sum("n").alias("n"), F.sum("n_insured").alias("n_insured"))
        .where("n > 0")
        .withColumn("pct_insured", percent(F.col("n_insured"), F.col("n")))
    )
    return standing.withColumn("revision", first_difference("pct_insured", group_lag("pct_insured", ["year"], "as_of_year")))


def release_effect_check(persons: DataFrame, releases: DataFrame) -> DataFrame:
    """What each correction release changes in the percent insured of state-years.

    A release only changes a record whose current version it delivered; without it,
    the record has its best version from any other release.  The two best versions of
    each record therefore give the effect of every release in one pass.
    """
    insured = F.coalesce(codes.insured(), F.lit(False)).cast("int").alias("insured")
    cell = F.struct("statefip", "year", insured)
    latest = Window.partitionBy("rec_id").orderBy(*[F.desc(c) for c in VERSION_ORDER])
    # Rows of one record and release are copies of each other.
    moves = cut_lineage(
        persons.groupBy("rec_id", "release_id")
        .agg(F.max("loaded_at").alias("loaded_at"), F.max(cell).alias("now"))
        .withColumn("place", F.row_number().over(latest))
        .withColumn("before", F.lead("now").over(latest))
        .where("place = 1")
        .groupBy("release_id", "now", "before")
        .agg(F.count("*").alias("n"))
    )
    current = moves.groupBy("now.statefip", "now.year").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("now.insured")).alias("n_insured")
    )
    corrections = releases.where("kind = 'correction'").select("release_id").distinct()

    def entry(version: str, changed: Column, n: Column, n_insured: Column) -> Column:
        names = ("statefip", "year")
        parts = [F.col(f"{version}.{c}").alias(c) for c in names]
        return F.struct(*parts, changed.alias("n_changed"), n.alias("n"), n_insured.alias("n_insured"))

    n, now, before = F.col("n"), F.col("now.insured"), F.col("before.insured")
    stays = F.col("now.statefip").eqNullSafe(F.col("before.statefip")) & (F.col("now.year") == F.col("before.year"))
    # What the release adds to each cell; a record that leaves a cell counts there too.
    zero = F.lit(0).cast("long")
    added = (
        F.when(F.col("before").isNull(), F.array(entry("now", n, n, n * now)))
        .when(stays, F.array(entry("now", n, zero, n * (now - before))))
        .otherwise(F.array(entry("now", n, n, n * now), entry("before", n, -n, -n * before)))
    )
    effects = (
        sized_join(moves, corrections, "release_id", "left_semi")
        .select("release_id", F.inline(added))
        .groupBy("release_id", "statefip", "year")
        .agg(*[F.sum(c).alias(c) for c in ("n_changed", "n", "n_insured")])
    )
    cells = merge(effects, current, ["statefip", "year"], "left", ("_added", "_after")).na.fill(0, ["n_after", "n_insured_after"])
    n_before = F.col("n_after") - F.col("n_added")
    hits_before = F.col("n_insured_after") - F.col("n_insured_added")
    return cells.select(
        "release_id",
        "statefip",
        "year",
        "n_changed",
        n_before.alias("n_before"),
        "n_after",
        F.when(hits_before > 0, percent(hits_before, n_before)).alias("pct_before"),
        F.when(F.col("n_insured_after") > 0, percent(F.col("n_insured_after"), F.col("n_after"))).alias("pct_after"),
    ).withColumn("pct_pt_change", F.col("pct_after") - F.col("pct_before"))
