"""Counts, shares and means with survey-table semantics.

Conventions used throughout the library:

* A share whose numerator count is zero is missing (NULL), not 0: a category
  with no rows has no row in a counted table, so it cannot have a share.
* A mean over a group is NULL when any value in the group is NULL; missing
  values are not skipped.
* Division never raises: a zero denominator gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_where(predicate: Column) -> Column:
    """Number of rows where the predicate is true (unknown counts as not)."""
    return F.count_if(predicate)


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(numerator: Column, denominator: Column) -> Column:
    """``(numerator / denominator) * 100``; NULL when the denominator is 0."""
    return ratio(numerator, denominator) * F.lit(100.0)


def present_only(count: Column) -> Column:
    """The count where above zero, else NULL (an absent category)."""
    return F.when(count > 0, count)


def share(
    predicate: Column, within: Column | None = None, scale: float = 100.0
) -> Column:
    """Aggregate: share of rows meeting ``predicate`` among rows meeting ``within``.

    Rows where ``within`` is unknown are not in the denominator; rows where
    ``predicate`` is unknown stay in it.  A zero numerator gives NULL.
    """
    base = F.lit(True) if within is None else within
    hits = F.count_if(base & predicate)
    total = F.count_if(base)
    return F.when(hits > 0, ratio(hits, total) * F.lit(float(scale)))


def strict_mean(column: Column | str) -> Column:
    """Aggregate: arithmetic mean that is NULL when any value is NULL."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(F.count(c) == F.count(F.lit(1)), F.avg(c))


def weighted_count_mean(value: Column, weight: Column) -> Column:
    """Aggregate: mean of ``value`` over pre-counted rows with ``weight`` copies
    each, NULL when any counted row has a NULL value.

    This is ``strict_mean`` for a table already grouped with a count column.
    """
    missing = F.sum(F.when(value.isNull(), weight).otherwise(F.lit(0)))
    total = F.sum(value.cast("double") * weight)
    return F.when(missing == 0, F.try_divide(total, F.sum(weight).cast("double")))
