"""Period-over-period changes within groups of an aggregated table.

Lags here mean "the previous row in time order within the group", not
"time minus one": a group that skips a period reaches back to the latest
earlier period it has.  All windows order by an explicit time column, since
DataFrames carry no row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: Sequence[str], time: str):
    keys = [F.col(k) for k in by]
    spec = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return spec.orderBy(F.col(time).asc_nulls_last())


def group_lag(value: str | Column, by: Sequence[str], time: str) -> Column:
    """Previous row's value within ``by`` in ``time`` order; NULL on the first row."""
    v = F.col(value) if isinstance(value, str) else value
    return F.lag(v).over(_window(by, time))


def lag_observed(value: str | Column, by: Sequence[str], time: str) -> Column:
    """Value of the latest earlier row where ``value`` is present.

    For a row whose own value is NULL the result is NULL too: a row absent
    from a filtered feature table has neither a value nor a lag.  Rows with a
    NULL value are skipped when looking back, exactly as if they had been
    filtered out before a plain lag.
    """
    v = F.col(value) if isinstance(value, str) else value
    frame = _window(by, time).rowsBetween(Window.unboundedPreceding, -1)
    return F.when(v.isNotNull(), F.last(v, ignorenulls=True).over(frame))


def first_difference(value: str | Column, previous: Column) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return v - previous


def percent_change(value: str | Column, previous: Column) -> Column:
    """``(value - previous) / previous * 100``; NULL when previous is 0 or NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide((v - previous).cast("double"), previous.cast("double")) * 100.0


def with_changes(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    time: str,
    prefix: str | None = None,
    percent: bool = False,
) -> DataFrame:
    """Add ``<prefix>_lag`` and ``<prefix>_change`` (and optionally
    ``<prefix>_pct_change``) for ``value`` within ``by`` in ``time`` order."""
    name = prefix or value
    previous = group_lag(value, by, time)
    out = df.withColumn(f"{name}_lag", previous)
    out = out.withColumn(f"{name}_change", F.col(value) - F.col(f"{name}_lag"))
    if percent:
        out = out.withColumn(
            f"{name}_pct_change", percent_change(value, F.col(f"{name}_lag"))
        )
    return out


def partition_total(value: str | Column, by: Sequence[str]) -> Column:
    """Group total repeated on every row (the frame is the whole group)."""
    v = F.col(value) if isinstance(value, str) else value
    keys = [F.col(k) for k in by]
    return F.sum(v).over(Window.partitionBy(*keys))


def share_of_total(value: str | Column, by: Sequence[str]) -> Column:
    """Each row's value over its group's total, a fraction."""
    v = F.col(value) if isinstance(value, str) else value
    return F.try_divide(v.cast("double"), partition_total(v, by).cast("double"))
