"""Record versions: exact repeats, latest version per key, and what changed.

Every reduction here is a ``groupBy`` with aggregates (``count``, ``max`` of a
struct, ``min`` of a struct) that pass over a group without collecting it.
Reductions to whole rows shuffle first: Spark sorts rows with text columns to
combine them, and before the shuffle it would sort all that a task has read,
only to find that most keys come once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Whole rows that one task sorts, on average, at most.
ROWS_PER_TASK = 500_000


def shuffled_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with the rows of a key together, in as many partitions as its size asks for.

    Counts ``df`` first.  A number left to the session's settings would be the same for
    every size, and adaptive execution joins partitions by their compressed size.
    """
    tasks = -(-df.count() // ROWS_PER_TASK)
    return df.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *keys)


def distinct_rows(df: DataFrame, identity: Sequence[str] | None = None) -> DataFrame:
    """Remove exact repeated rows.

    When the caller knows that rows equal on ``identity`` are identical in
    every column, pass it: repeats are then found on those columns alone,
    which hashes and compares a few keys instead of every (possibly long)
    column.  Without it every column is compared, NULLs equal.
    """
    if identity:
        return shuffled_by_key(df, *identity).dropDuplicates(list(identity))
    return df.distinct()


def latest_by_key(
    df: DataFrame, key: Sequence[str] | str, order: Sequence[str]
) -> DataFrame:
    """One row per key: the whole row that is largest on ``order``.

    Ties on ``order`` are broken by the remaining columns, so the result is
    deterministic.  Implemented as ``max`` of a struct led by the ordering
    columns, which is associative, commutative and idempotent: merging
    deliveries in any order or grouping, or twice, gives the same rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in list(order) + rest]).alias("__v")
    winners = shuffled_by_key(df, *keys).groupBy(*keys).agg(F.max(packed).alias("__v"))
    return winners.select(*[F.col(k) for k in keys], "__v.*").select(*df.columns)


def merge_latest(
    current: DataFrame, delivery: DataFrame, key: Sequence[str] | str, order: Sequence[str]
) -> DataFrame:
    """Upsert a delivery into a current table: a key's row is replaced only by
    a row that wins on ``order``; keys not delivered keep their row."""
    return latest_by_key(current.unionByName(delivery), key, order)


def version_changes(
    df: DataFrame,
    key: str,
    version: str,
    order: Sequence[str],
    compared: Sequence[str],
    time: str,
) -> DataFrame:
    """Records with at least two versions and the columns their last version
    changed relative to the first.

    Versions of a key are its distinct ``version`` values (rows equal on key
    and version being copies).  The first and last versions are the smallest
    and largest on ``order``.  ``changed_columns`` lists, in ascending name
    order, the ``compared`` columns that differ between them, NULL against a
    value counting as a difference.
    """
    names = sorted(compared)
    fields = list(order) + [c for c in names if c not in order]
    packed = F.struct(*[F.col(c) for c in fields])
    # A record's versions are few, so their set is combined map-side and the
    # whole reduction needs one exchange (a distinct count would add one).
    agg = df.groupBy(key).agg(
        F.size(F.collect_set(version)).cast("long").alias("versions"),
        F.min(time).alias(f"first_{time}"),
        F.max(time).alias(f"last_{time}"),
        F.min(packed).alias("__first"),
        F.max(packed).alias("__last"),
    )
    changed = F.array_compact(
        F.array(
            *[
                F.when(
                    ~F.col(f"__first.{c}").eqNullSafe(F.col(f"__last.{c}")), F.lit(c)
                )
                for c in names
            ]
        )
    )
    return agg.where(F.col("versions") >= 2).select(
        key,
        "versions",
        f"first_{time}",
        f"last_{time}",
        changed.alias("changed_columns"),
    )
