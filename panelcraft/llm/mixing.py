"""Mix documents of several sources in given proportions.

A source's documents are ordered by a hash of their id.  Whether a document is
taken once more depends only on whether its hash lies below the source's
threshold, so the mix is a filter and needs no sort.  The threshold comes from
histograms: sizes summed by source and hash bucket show the bucket in which the
budget runs out, and only that bucket is divided further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.llm.tables import join_small, stored

# Bits of the hash that one histogram resolves, and the number of histograms.
BUCKET_BITS = 12
LEVELS = 4
MAX_REPEATS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size among sources by weight, none above its limit.

    ``sources`` has one row per source with ``source_size`` and ``weight``.  A
    source can give at most ``max_repeats`` times its size; what it can't give
    is shared again by weight among the others.  Sources reach their limits in
    the order of limit / weight, so one pass in that order settles all shares.
    Adds ``target``.  A source of size 0 gets 0.
    """
    limit = (F.col("source_size") * max_repeats).cast("double")
    order = [limit / F.col("weight"), F.col("source")]
    before = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    onwards = Window.orderBy(*order).rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    level = (
        F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    ) / F.sum("weight").over(onwards)
    filled = sources.withColumn("__limit", limit).withColumn("__level", level)
    # All sources from the first that stays below its limit on share its level.
    stays_below = F.when(F.col("__level") * F.col("weight") < F.col("__limit"), F.col("__level"))
    shared = F.first(stays_below, ignorenulls=True).over(everything) * F.col("weight")
    return filled.withColumn(
        "target", F.least("__limit", F.coalesce(shared, F.col("__limit")))
    ).drop("__limit", "__level")


def hash_thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all of it is taken, and below which hash once more.

    ``rows``: ``source``, ``size`` and ``hash`` (from 0 to 2**48 - 1).  Returns
    ``source, source_size, target, repeats, threshold``.  Documents with a hash
    below ``threshold`` are taken ``repeats + 1`` times.  The document on which
    the budget runs out is taken if that comes nearer to the target.
    """
    total = LEVELS * BUCKET_BITS
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    known = ["source", "source_size", "target", "repeats"]
    state = targets.withColumn("repeats", repeats.cast("int")).select(
        *known,
        (F.col("target") - F.col("repeats") * F.col("source_size")).alias("need"),
        F.lit(0).cast("long").alias("bucket"),
    )
    for level in range(1, LEVELS + 1):
        state = stored(state, "mix-state")
        bucket = F.shiftright("hash", total - level * BUCKET_BITS)
        inside = join_small(
            rows.select("source", "size", bucket.alias("part")).withColumn(
                "bucket", F.shiftright("part", BUCKET_BITS)
            ),
            state,
            ["source", "bucket"],
        )
        sums = inside.groupBy(*known, "need", "part").agg(F.sum("size").alias("size"))
        by_hash = Window.partitionBy("source").orderBy("part")
        running = sums.withColumn("upto", F.sum("size").over(by_hash))
        # The first bucket in which the budget runs out, or the last of all.
        last = F.lead("part").over(by_hash).isNull()
        reached = running.withColumn("last", last).where((F.col("upto") > F.col("need")) | F.col("last"))
        state = reached.groupBy(*known, "need").agg(
            F.min_by(F.struct("part", "upto", "size"), "part").alias("cut")
        ).select(
            *known,
            (F.col("need") - F.col("cut.upto") + F.col("cut.size")).alias("need"),
            F.col("cut.part").alias("bucket"),
            F.col("cut.size").alias("edge"),
        )
        if level < LEVELS:
            state = state.drop("edge")
    nearer = (F.col("need") > 0) & (F.col("need") * 2 >= F.col("edge"))
    return stored(
        state.select(*known, (F.col("bucket") + nearer.cast("long")).alias("threshold")), "mix-thresholds"
    )


def _source_key() -> Column:
    """The source, with a prefix that keeps NULL apart from all others and last in order."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - LEVELS * BUCKET_BITS)


def mix(
    docs: DataFrame, weights: DataFrame | None = None, max_repeats: int = MAX_REPEATS, name: str = "mix"
) -> DataFrame:
    """How often the mix takes each document.

    ``docs``: ``doc_id``, ``text``, ``source``; further columns are kept.
    ``weights``: ``source`` and a positive ``weight`` for every source.  Without
    it, the sources weigh 1, 2, 3, 1, 2, 3 ... in code-point order, the NULL
    source last.  The budget is the number of words in all documents.

    Adds the column ``name``, a struct of the source's size and target (``source_size``,
    ``target``) and the number of times the document is taken (``copies``).  A
    NULL or empty text has size 0.  Repeated rows share their id's hash and so
    their fate.  An empty table gives an empty result.
    """
    rows = stored(
        docs.select(
            _source_key().alias("source"), word_count(F.col("text")).alias("size"), _hash().alias("hash")
        ),
        "mix-rows",
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    if weights is None:
        rank = F.row_number().over(Window.orderBy("source")) - 1
        sources = sources.withColumn("weight", rank % 3 + 1)
    else:
        sources = sources.join(weights.select(_source_key().alias("source"), "weight"), "source")
    cuts = hash_thresholds(rows, source_targets(sources, max_repeats))
    plan = cuts.select(F.col("source").alias("__source"), F.struct(*cuts.columns[1:]).alias("__cut"))
    once_more = (_hash() < F.col("__cut.threshold")).cast("int")
    # A source at its limit has no threshold, but documents without words may lie below it.
    copies = F.least(F.col("__cut.repeats") + once_more, F.lit(max_repeats))
    return join_small(docs.withColumn("__source", _source_key()), plan, "__source").select(
        *docs.columns,
        F.struct("__cut.source_size", "__cut.target", copies.alias("copies")).alias(name),
    )
