"""Checks of a unit-by-period panel before it is fitted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of distinct periods ``missing_periods`` accepts; the period
# list is built once on the driver and attached to every unit's row.
MAX_PERIODS = 4000


def describe_panel(df: DataFrame, unit: str, time: str) -> DataFrame:
    """One row describing the panel key.

    ``n_rows``; ``n_null_keys`` (rows with a NULL unit or period); among rows
    with both keys, ``n_units``, ``n_periods`` and ``n_duplicate_keys`` (key
    pairs occurring more than once); ``balanced`` when every unit has exactly
    one row for every period.  Rows are counted per key pair first, so the
    final aggregate sees one row per pair.
    """
    keyed = df.groupBy(unit, time).agg(F.count(F.lit(1)).alias("c"))
    both = F.col(unit).isNotNull() & F.col(time).isNotNull()
    summary = keyed.agg(
        F.sum("c").alias("n_rows"),
        F.count_distinct(F.when(both, F.col(unit))).alias("n_units"),
        F.count_distinct(F.when(both, F.col(time))).alias("n_periods"),
        F.count_if(both & (F.col("c") > 1)).alias("n_duplicate_keys"),
        F.coalesce(F.sum(F.when(~both, F.col("c"))), F.lit(0)).alias("n_null_keys"),
        F.count_if(both).alias("n_pairs"),
    )
    balanced = (F.col("n_duplicate_keys") == 0) & (
        F.col("n_pairs") == F.col("n_units") * F.col("n_periods")
    )
    return summary.select(
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        F.col("n_units").cast("long").alias("n_units"),
        F.col("n_periods").cast("long").alias("n_periods"),
        F.col("n_duplicate_keys").cast("long").alias("n_duplicate_keys"),
        F.col("n_null_keys").cast("long").alias("n_null_keys"),
        balanced.alias("balanced"),
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: non-NULL and NULL counts, minimum, maximum and mean of the
    non-NULL values (as doubles; NULL when there are none).

    One aggregate computes every statistic of every column in a single pass;
    its single result row is then unpivoted to one row per column.
    """
    stats = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        stats += [
            F.count(v).alias(f"nn{i}"),
            F.min(v).alias(f"mn{i}"),
            F.max(v).alias(f"mx{i}"),
            F.avg(v).alias(f"av{i}"),
        ]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *stats)
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"nn{i}").alias("n_non_null"),
            (F.col("__rows") - F.col(f"nn{i}")).alias("n_null"),
            F.col(f"mn{i}").alias("min_value"),
            F.col(f"mx{i}").alias("max_value"),
            F.col(f"av{i}").alias("mean_value"),
        )
        for i, c in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*entries)).alias("p")).select("p.*")


def missing_periods(
    cells: DataFrame,
    unit: str,
    time: str,
    kept=None,
    max_periods: int = MAX_PERIODS,
) -> DataFrame:
    """``unit, time, reason``: for every unit, each period of the whole table
    that the unit lacks (``reason`` = ``absent``), and each period it has
    where ``kept`` is false or NULL on all its rows (``dropped``).

    The distinct periods (a short list, checked against ``max_periods``:
    more raises rather than truncating) are fetched once; per unit one
    aggregate gathers the periods it has and keeps, at most one entry per
    period, and array differences give the gaps.  No unit is paired with
    every period by a join.
    """
    periods = [
        r[0]
        for r in cells.where(F.col(time).isNotNull())
        .select(time)
        .distinct()
        .limit(max_periods + 1)
        .collect()
    ]
    if len(periods) > max_periods:
        raise ValueError(f"more than {max_periods} distinct periods")
    dtype = cells.schema[time].dataType
    every = F.array(*[F.lit(p).cast(dtype) for p in sorted(periods)]).cast(T.ArrayType(dtype))
    keep = F.lit(True) if kept is None else F.coalesce(kept, F.lit(False))
    per_unit = cells.where(F.col(time).isNotNull()).groupBy(unit).agg(
        F.collect_set(time).alias("__seen"),
        F.collect_set(F.when(keep, F.col(time))).alias("__kept"),
    )
    gaps = F.concat(
        F.transform(
            F.array_except(every, F.col("__seen")),
            lambda t: F.struct(t.alias("t"), F.lit("absent").alias("r")),
        ),
        F.transform(
            F.array_except(F.col("__seen"), F.col("__kept")),
            lambda t: F.struct(t.alias("t"), F.lit("dropped").alias("r")),
        ),
    )
    return per_unit.select(F.col(unit), F.explode(gaps).alias("__g")).select(
        F.col(unit), F.col("__g.t").alias(time), F.col("__g.r").alias("reason")
    )
