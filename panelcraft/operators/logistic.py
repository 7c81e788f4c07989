"""Logistic regression with a ridge penalty, on rows counted by pattern.

Rows with the same features and the same level are counted first, so each Newton
step is one small job that sums the gradient and the cross products of the features
by level.  The driver solves for the features alone; the levels' own effects follow
from them, since no two levels share a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_STEPS = 200
TOLERANCE = 1e-11


@dataclass
class LogisticFit:
    """Intercept, slope of each feature and effect of each level (0 where not fitted)."""

    intercept: float
    slopes: dict[str, float]
    level: str
    effects: DataFrame

    def with_chance(self, rows: DataFrame, name: str = "chance") -> DataFrame:
        """Add the predicted chance of a success."""
        effect = F.coalesce("__effect", F.lit(0.0))
        joined = rows.join(F.broadcast(self.effects.withColumnRenamed("effect", "__effect")), self.level, "left")
        odds = F.lit(self.intercept) + effect
        for feature, slope in self.slopes.items():
            odds = odds + F.col(feature) * F.lit(slope)
        return joined.withColumn(name, _chance(odds)).drop("__effect")

    def coefficients(self) -> DataFrame:
        """``term, <level>, coefficient``: the level is NULL but for its own effects."""
        kind = self.effects.schema[self.level].dataType.simpleString()
        rows = [("intercept", None, self.intercept), *((k, None, v) for k, v in self.slopes.items())]
        named = self.effects.sparkSession.createDataFrame(rows, f"term string, {self.level} {kind}, coefficient double")
        return named.union(self.effects.select(F.lit(self.level), self.level, "effect"))


def _chance(odds: Column) -> Column:
    # Never raises e to a positive power, which could overflow.
    small = F.exp(-F.abs(odds))
    return F.when(odds >= 0, 1 / (1 + small)).otherwise(small / (1 + small))


def _sums(counts: DataFrame, features: list[str], level: str, slopes: np.ndarray, effects: dict) -> dict:
    """Per level: log-likelihood, gradient and cross products at the given coefficients.

    Each task adds up its own rows; the driver gets one row of sums per level and batch.
    """
    kind = counts.schema[level].dataType.simpleString()
    first, second = np.triu_indices(len(slopes))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            n, hits = rows["n"].to_numpy(float), rows["hits"].to_numpy(float)
            x = np.column_stack([np.ones(len(rows)), rows[features].to_numpy(float)])
            odds = x @ slopes + rows[level].map(effects).to_numpy(float)
            chance = 1 / (1 + np.exp(-np.clip(odds, -700, 700)))
            value = hits * odds - n * np.logaddexp(0, odds)
            parts = [value[:, None], x * (hits - n * chance)[:, None], x[:, first] * x[:, second] * (n * chance * (1 - chance))[:, None]]
            sums = pd.DataFrame(np.hstack(parts)).groupby(rows[level].to_numpy()).sum()
            yield pd.DataFrame({level: sums.index, "sums": list(sums.to_numpy())})

    found: dict = {}
    for row in counts.mapInPandas(add_up, f"{level} {kind}, sums array<double>").collect():
        found[row[0]] = found.get(row[0], 0) + np.array(row[1])
    return found


def ridge_logistic(counts: DataFrame, features: Sequence[str], level: str) -> LogisticFit | None:
    """Fit the log-odds of a hit on ``features`` and one effect per ``level``.

    ``counts``: a stored table with a row per pattern, with ``n`` trials and ``hits`` successes; feature
    and level values are not NULL.  Maximises the log-likelihood minus half the sum
    of squared slopes and effects; the intercept is free.  Returns None unless there
    are both successes and failures.
    """
    features, k = list(features), len(features) + 1
    totals = counts.groupBy(level).agg(F.sum("n"), F.sum("hits")).collect()
    trials, successes = sum(r[1] for r in totals), sum(r[2] for r in totals)
    if not 0 < successes < trials:
        return None
    levels = [r[0] for r in totals]
    slopes, effects = np.zeros(k), np.zeros(len(levels))
    slopes[0] = np.log(successes / (trials - successes))
    upper = np.triu_indices(k)
    step, best = None, -np.inf
    for _ in range(MAX_STEPS):
        found = _sums(counts, features, level, slopes, dict(zip(levels, effects)))
        sums = np.array([found[v] for v in levels])
        value = sums[:, 0].sum() - (slopes[1:] @ slopes[1:] + effects @ effects) / 2
        if step is not None and value < best - 1e-9 * abs(best):
            # Too far: go back half of the way.
            step = (step[0] / 2, step[1] / 2)
            slopes, effects = slopes - step[0], effects - step[1]
            continue
        best = value
        cross = np.zeros((len(levels), k, k))
        cross[:, upper[0], upper[1]] = cross[:, upper[1], upper[0]] = sums[:, 1 + k :]
        gradient = sums[:, 1 : 1 + k].sum(axis=0) - np.append(0, slopes[1:])
        own_gradient = sums[:, 1] - effects
        own = cross[:, 0, 0] + 1
        link = cross[:, 0, :]
        whole = cross.sum(axis=0) + np.diag(np.append(0.0, np.ones(k - 1)))
        reduced = whole - (link / own[:, None]).T @ link
        move = np.linalg.solve(reduced, gradient - link.T @ (own_gradient / own))
        step = (move, (own_gradient - link @ move) / own)
        slopes, effects = slopes + step[0], effects + step[1]
        if max(np.abs(step[0]).max(), np.abs(step[1]).max()) < TOLERANCE:
            break
    else:
        raise ArithmeticError(f"no convergence within {MAX_STEPS} steps")
    kind = counts.schema[level].dataType.simpleString()
    table = counts.sparkSession.createDataFrame(
        [(v, float(e)) for v, e in zip(levels, effects)], f"{level} {kind}, effect double"
    )
    return LogisticFit(float(slopes[0]), dict(zip(features, map(float, slopes[1:]))), level, table)
