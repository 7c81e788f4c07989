"""Equi-joins with survey-table semantics.

* NULL keys match each other, as in ``GROUP BY``.
* Clashing non-key columns are kept from both sides with ``_x`` and ``_y``
  suffixes instead of becoming ambiguous.
* A side is broadcast only after its row count has been checked against a
  bound; above the bound the join is left to the planner (sort-merge, with
  adaptive execution splitting skewed partitions).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest number of rows a side may have to be broadcast by ``sized_join``.
DEFAULT_BROADCAST_ROWS = 2_000_000


def merge(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on the named keys with NULL-safe equality, one copy of each key.

    ``how`` is ``inner`` or ``left``.  For a left join the key values are the
    left side's.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    keys = list(on)
    shared = (set(left.columns) & set(right.columns)) - set(keys)
    lname, rname = "__l_", "__r_"
    l_cols = {c: (c + suffixes[0] if c in shared else c) for c in left.columns}
    r_cols = {c: (c + suffixes[1] if c in shared else c) for c in right.columns}
    lhs = left.select(*[F.col(c).alias(lname + c) for c in left.columns])
    rhs = right.select(*[F.col(c).alias(rname + c) for c in right.columns])
    cond = None
    for k in keys:
        term = F.col(lname + k).eqNullSafe(F.col(rname + k))
        cond = term if cond is None else cond & term
    joined = lhs.join(rhs, cond, how)
    out = [F.col(lname + c).alias(l_cols[c]) for c in left.columns]
    out += [
        F.col(rname + c).alias(r_cols[c]) for c in right.columns if c not in keys
    ]
    return joined.select(*out)


def natural_merge(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on every column name the two sides share."""
    keys = [c for c in left.columns if c in set(right.columns)]
    if not keys:
        raise ValueError("no shared columns to join on")
    return merge(left, right, keys, how)


def attach_period_value(
    df: DataFrame, unit: str, time: str, period, value: str, name: str | None = None
) -> DataFrame:
    """Copy ``value`` at ``time == period`` to every row of the same unit.

    Units without a row for that period are dropped; a unit whose row exists
    but holds a NULL value keeps its rows with a NULL copy.  Written as a
    window over the unit rather than a self-join.
    """
    target = name or f"{value}_at_{period}"
    w = Window.partitionBy(F.col(unit))
    at_period = F.col(time) == F.lit(period)
    has_period = F.max(at_period.cast("int")).over(w)
    copied = F.max(F.when(at_period, F.col(value))).over(w)
    return (
        df.withColumn("__has", has_period)
        .withColumn(target, copied)
        .where(F.col("__has") == 1)
        .drop("__has")
    )


def sized_join(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``small`` only when it is proven small enough.

    Counts ``small`` (one cheap action on the small side) and broadcasts it
    when it has at most ``max_broadcast_rows`` rows; otherwise leaves the
    choice to the planner so a large side is shuffled instead of shipped to
    every executor.
    """
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
