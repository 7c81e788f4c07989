"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.tables import stored


def _lowest(pairs: DataFrame) -> DataFrame:
    """Attach to each pair the lowest ``b`` of its ``a``, or ``a`` itself if lower."""
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    return pairs.join(lowest.select("a", F.least("a", "low").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link to another node.

    ``links`` has the columns ``a`` and ``b``, in any order and with repeats.
    Returns ``node`` and ``component``, the smallest node that can be reached;
    a component's smallest node has no row of its own.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.  Each step
    is a grouped minimum joined back, so a node with very many neighbours is
    combined before the shuffle and its pairs can be split among tasks.
    """
    pairs = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        larger = _lowest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _lowest(stored(larger.distinct(), "links"))
        pairs = stored(
            smaller.select("a", F.col("low").alias("b"))
            .union(smaller.where("b != low").select("b", "low"))
            .distinct(),
            "links",
        )
        found = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == state:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
