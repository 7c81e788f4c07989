"""Take the effects of two keys out of columns, however many values both keys have.

Each value of a key (a household, a state-age pair) has an effect of its own.  Taking
out one key is a matter of group means.  For two, the effects of the second key (the
*levels*) solve a symmetric system with a row per level, which conjugate gradients solve
without ever bringing it to the driver: a step needs its product with a vector, and that is one
group mean and one sum on Spark.  Where groups are small and many, like households, they
are first summed into one row per two levels that they link, so that a step no longer
grows with their number.  Only vectors with an entry per level reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcraft.session import cut_lineage

#: Most levels of the second key: their vectors are held by the driver and broadcast.
MAX_LEVELS = 500_000
MAX_STEPS = 1000
#: A column is solved when what is left of its right-hand side is this small a part of it.
TOLERANCE = 1e-9
#: Groups are summed by pairs of levels if that makes at most so many pairs per row at first.
MAX_PAIRS_PER_ROW = 16


@dataclass
class TwoKeyEffects:
    """``effects``: per level (index) and column, the level's effect.  It is unique up to a
    constant per set of levels that groups link; residuals don't depend on that constant."""

    effects: pd.DataFrame
    group: str
    level: str
    weight: str | None

    def residuals(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """``rows`` with each column replaced by what both keys leave of it."""
        names = [f"__effect{i}" for i in range(len(columns))]
        table = _table(rows, self.level, self.effects[list(columns)].set_axis(names, axis=1))
        joined = rows.join(F.broadcast(table), self.level)
        freed = joined.withColumns({c: F.col(c) - F.col(e) for c, e in zip(columns, names)}).drop(*names)
        weight = F.lit(1.0) if self.weight is None else F.col(self.weight)
        return _less_group_means(freed, self.group, list(columns), weight)


def _table(like: DataFrame, level: str, values: pd.DataFrame) -> DataFrame:
    """The driver's values per level as a DataFrame, its key typed as in ``like``."""
    columns = {level: pa.array(list(values.index)), **{c: pa.array(values[c].to_numpy()) for c in values}}
    table = like.sparkSession.createDataFrame(pa.table(columns))
    return table.withColumn(level, F.col(level).cast(like.schema[level].dataType))


def _less_group_means(rows: DataFrame, group: str, columns: list[str], weight) -> DataFrame:
    names = [f"__mean{i}" for i in range(len(columns))]
    means = rows.groupBy(group).agg(
        *[(F.sum(weight * F.col(c)) / F.sum(weight)).alias(m) for c, m in zip(columns, names)]
    )
    joined = rows.join(means, group)
    return joined.withColumns({c: F.col(c) - F.col(m) for c, m in zip(columns, names)}).drop(*names)


def _sums_by_level(pairs: DataFrame, group: str, level: str, columns: list[str]) -> pd.DataFrame:
    """Per level: the weighted sum of its deviations from the means of its groups.

    ``pairs`` has a row per group and level, so a group has no more rows than there are levels.
    """
    w, whole = F.col("__w"), Window.partitionBy(group)
    means = {c: F.sum(w * F.col(c)).over(whole) / F.sum(w).over(whole) for c in columns}
    freed = pairs.select(level, *[(w * (F.col(c) - mean)).alias(c) for c, mean in means.items()])
    sums = freed.groupBy(level).agg(*[F.sum(c).alias(c) for c in columns])
    return sums.toArrow().to_pandas().set_index(level)


def two_key_effects(
    rows: DataFrame, columns: Sequence[str], group: str, level: str, weight: str | None = None
) -> TwoKeyEffects:
    """Find the effects of ``level`` on each column, beside one effect per ``group``.

    Keys, columns and weights are not NULL.  Choose the key with fewer values as
    ``level``; ``group`` may have any number.  Raises ``ValueError`` above
    ``MAX_LEVELS`` levels and ``ArithmeticError`` without convergence.
    """
    columns = list(columns)
    w = F.lit(1.0) if weight is None else F.col(weight)
    seen = rows.select(level).distinct().limit(MAX_LEVELS + 1).toArrow().to_pandas()[level]
    if len(seen) > MAX_LEVELS:
        raise ValueError(f"{level} has more than {MAX_LEVELS} values")
    effects = pd.DataFrame(0.0, index=pd.Index(seen, name=level), columns=columns)
    counted = cut_lineage(
        rows.groupBy(group, level).agg(
            F.sum(w).alias("__w"), *[(F.sum(w * F.col(c)) / F.sum(w)).alias(c) for c in columns]
        )
    )
    # A group with one level says nothing about differences between levels.
    several = counted.groupBy(group).agg(F.count(F.lit(1)).alias("__levels")).where("__levels > 1").select(group)
    # Kept by group, so that the steps below only move sums per level.
    pairs = counted.join(several, group).repartition(group).sortWithinPartitions(group)
    pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        target = _sums_by_level(pairs, group, level, columns)
        if len(target):
            effects.loc[target.index] = _solve(pairs.select(group, level, "__w"), target, group, level)
    finally:
        pairs.unpersist()
    return TwoKeyEffects(effects, group, level, weight)


def _linked_levels(links: DataFrame, group: str, level: str) -> DataFrame | None:
    """``<level>, __other, __w``: how strongly groups link each two levels.

    Persisted; None if that takes more rows than ``links`` has, as with groups of many levels.
    """
    levels = F.col("levels").cast("double")
    sizes = links.groupBy(group).agg(F.count(F.lit(1)).alias("levels"))
    rows, pairs = sizes.agg(F.sum(levels), F.sum(levels * levels)).first()
    if pairs > MAX_PAIRS_PER_ROW * rows:
        return None
    share = F.col("__w") / F.sum("__w").over(Window.partitionBy(group))
    others = links.select(group, F.col(level).alias("__other"), F.col("__w").alias("__other_w"))
    met = links.withColumn("__share", share).join(others, group).where(F.col(level) != F.col("__other"))
    linked = met.groupBy(level, "__other").agg(F.sum(F.col("__share") * F.col("__other_w")).alias("__w"))
    # The checkpoint has as few partitions as its size asks for.
    linked = cut_lineage(linked).persist(StorageLevel.MEMORY_AND_DISK)
    if linked.count() <= rows:
        return linked
    linked.unpersist()
    return None


def _sums_of_differences(linked: DataFrame, vector: DataFrame, level: str, columns: list[str]) -> pd.DataFrame:
    """What ``_sums_by_level`` gives for a column that depends on the level only."""
    others = vector.toDF(*["__other" if c == level else f"__{c}" for c in vector.columns])
    joined = linked.join(F.broadcast(vector), level).join(F.broadcast(others), "__other")
    sums = joined.groupBy(level).agg(*[F.sum(F.col("__w") * (F.col(c) - F.col(f"__{c}"))).alias(c) for c in columns])
    return sums.toArrow().to_pandas().set_index(level)


def _solve(links: DataFrame, target: pd.DataFrame, group: str, level: str) -> np.ndarray:
    """Solve for all columns at once; ``links`` has a row per group and level."""
    linked = _linked_levels(links, group, level)
    columns = [f"v{i}" for i in range(target.shape[1])]

    def product(step: np.ndarray) -> np.ndarray:
        vector = _table(links, level, pd.DataFrame(step, index=target.index, columns=columns))
        if linked is None:
            sums = _sums_by_level(links.join(F.broadcast(vector), level), group, level, columns)
        else:
            sums = _sums_of_differences(linked, vector, level, columns)
        return sums.loc[target.index].to_numpy(float)

    try:
        return _conjugate_gradients(links, target, level, product)
    finally:
        if linked is not None:
            linked.unpersist()


def _conjugate_gradients(
    links: DataFrame, target: pd.DataFrame, level: str, multiply: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Conjugate gradients for all columns at once, scaled by each level's own weight."""
    scale = links.groupBy(level).agg(F.sum("__w").alias("w")).toArrow().to_pandas().set_index(level)
    scale = scale.loc[target.index].to_numpy(float)
    left = target.to_numpy(float)
    found = np.zeros_like(left)
    enough = TOLERANCE**2 * (left * left / scale).sum(axis=0)
    scaled = left / scale
    step, size = scaled.copy(), (left * scaled).sum(axis=0)
    for _ in range(MAX_STEPS):
        active = size > enough
        if not active.any():
            return found
        product = multiply(step)
        curve = (step * product).sum(axis=0)
        active &= curve > 0
        length = np.where(active, size / np.where(active, curve, 1.0), 0.0)
        found, left = found + length * step, left - length * product
        scaled = left / scale
        new_size = np.where(active, (left * scaled).sum(axis=0), 0.0)
        step = scaled + np.where(active, new_size / np.where(active, size, 1.0), 0.0) * step
        size = new_size
    raise ArithmeticError(f"no convergence within {MAX_STEPS} steps")


def linked_sets(rows: DataFrame, group: str, level: str) -> int:
    """Number of sets of levels that no group links.

    Every level takes the smallest number that its groups hold; between passes the driver
    follows these numbers on, so long chains need few passes.
    """
    links = cut_lineage(rows.select(group, level).distinct())
    index = pd.Index(links.select(level).distinct().toArrow().to_pandas()[level], name=level)
    label = np.arange(len(index))
    while True:
        numbers = F.broadcast(_table(links, level, pd.DataFrame({"label": label}, index=index)))
        joined = links.join(numbers, level)
        least = joined.groupBy(group).agg(F.min("label").alias("least"))
        met = joined.join(least, group).groupBy("label").agg(F.min("least").alias("least"))
        met = met.toArrow().to_pandas()
        # Sets are named by their smallest number, so a set's name leads to a smaller one.
        onward = np.arange(len(index))
        onward[met["label"]] = met["least"]
        if (onward[label] == label).all():
            return len(np.unique(label))
        while (onward[onward] != onward).any():
            onward = onward[onward]
        label = onward[label]
