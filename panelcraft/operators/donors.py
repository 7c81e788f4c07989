"""The nearest complete record for each record with gaps.

Records and donors are matched on known codes, a missing code matching any value,
and the nearest donor is sought below a record's id first, then above it.

A record with gaps is looked up once in each combination of codes that it could
have; complete records stay as they are.  Ids are cut into ranges, so that a group of
any size is searched in many tasks: the search within a range needs only its own
donors, and beyond it only the first and last donor of the other ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.operators.joins import sized_join

# Ids in a range, and the largest number of ranges that ids are cut into.
RANGE_IDS = 1_000_000
MAX_RANGES = 100_000


# The nearest value before or after a row, in one pass over the window.  A frame that
# runs on to the end of the window would be read anew for every row.
def _previous(column: str) -> Column:
    return F.expr(f"lag({column}) IGNORE NULLS")


def _next(column: str) -> Column:
    return F.expr(f"lead({column}) IGNORE NULLS")


def nearest_donors(
    seekers: DataFrame,
    donors: DataFrame,
    id_column: str,
    same: Sequence[str],
    codes: Sequence[str],
    given: Sequence[str],
    range_ids: int | None = None,
) -> DataFrame:
    """``<id>, donor``: the donor with the largest id below each seeker's, else the smallest above.

    A donor has the seeker's values in ``same`` (NULL equals NULL) and in those of
    ``codes`` that the seeker has; its own codes are complete.  Ids are whole numbers,
    unique on each side, and no seeker is a donor.  ``donor`` holds the donor's id,
    codes and ``given`` columns.  Seekers without a donor are left out.
    """
    group = [*same, *codes]
    if range_ids is None:
        low, high = donors.agg(F.min(id_column), F.max(id_column)).first()
        range_ids = max(RANGE_IDS, ((high or 0) - (low or 0)) // MAX_RANGES)
    block = F.floor(F.col(id_column) / range_ids).alias("block")
    # A donor's codes are those of its group, so they are not shuffled twice.
    record = F.struct(id_column, *given)
    offered = donors.select(*group, F.col(id_column).alias("at"), record.alias("donor"), block)

    wanted = {c: f"__{c}" for c in group}
    asked = seekers.select(F.col(id_column).alias("at"), block, *[F.col(c).alias(n) for c, n in wanted.items()])
    fits = None
    for c, n in wanted.items():
        test = F.col(c).eqNullSafe(F.col(n))
        test = test | F.col(n).isNull() if c in codes else test
        fits = test if fits is None else fits & test
    combinations = offered.select(*group).distinct()
    asked = sized_join(asked, combinations, fits).select(*group, "at", F.lit(None).cast(offered.schema["donor"].dataType).alias("donor"), "block")

    # First and last donor of each range, then of all ranges before and after it.
    ends = offered.groupBy(*group, "block").agg(F.min("donor").alias("first"), F.max("donor").alias("last"))
    no_end = F.lit(None).cast(offered.schema["donor"].dataType)
    places = (
        ends.withColumn("asked", F.lit(False))
        .union(asked.select(*group, "block", no_end, no_end, F.lit(True)).distinct())
        .groupBy(*group, "block")
        .agg(F.max("first").alias("first"), F.max("last").alias("last"), F.max("asked").alias("asked"))
    )
    ranges = Window.partitionBy(*group).orderBy("block")
    beyond = places.select(
        *group,
        "block",
        "asked",
        _previous("last").over(ranges).alias("before"),
        _next("first").over(ranges).alias("after"),
    ).where("asked")

    # Within a range: donors and seekers in the order of their ids.
    here = Window.partitionBy(*group, "block").orderBy("at")
    near = (
        offered.select(*group, "at", "donor", "block")
        .union(asked)
        .select(
            *group,
            "at",
            "block",
            "donor",
            _previous("donor").over(here).alias("below"),
            _next("donor").over(here).alias("above"),
        )
        .where("donor IS NULL")
    )
    keys = [F.col(f"n.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*group, "block"]]
    found = near.alias("n").join(beyond.alias("b"), keys, "left")

    def whole(donor: Column) -> Column:
        values = [donor[id_column].alias(id_column), *[F.col(f"n.{c}") for c in codes], *[donor[c].alias(c) for c in given]]
        return F.when(donor.isNotNull(), F.struct(*values))

    best = found.groupBy(F.col("at").alias(id_column)).agg(
        F.max(whole(F.coalesce("below", "before"))).alias("below"), F.min(whole(F.coalesce("above", "after"))).alias("above")
    )
    return best.select(id_column, F.coalesce("below", "above").alias("donor"))
