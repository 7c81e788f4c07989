"""Least-squares lines and two-way fixed-effects regressions on Spark.

Every pass over rows is a Spark aggregate; what reaches the driver is a
matrix whose side is the number of regressors plus the number of levels of
the *smaller* panel dimension, independent of the number of rows or units.

Two-way fixed effects (Frisch-Waugh-Lovell, exact for unbalanced panels):

1. keep rows with no NULL in the keys, the response or the regressors; when
   several models are fitted together, a row is repeated once per model
   whose sample holds it and every aggregate is also keyed by the model;
2. give one indicator column to each level of the smaller dimension
   ("dummied"), and absorb the larger one ("absorbed") by taking deviations
   from its group means;
3. one aggregate per absorbed group (count, means, which dummied levels it
   has) is joined back to the rows, and one aggregate per dummied level sums
   the deviations and their products.  Both are plain aggregates, combined
   map-side, so a group holding a large share of rows never lands whole in
   one task, and the driver receives one row per dummied level;
4. on the driver, partial the indicators out of ``G`` (pseudo-inverse, so a
   disconnected panel is handled through the rank), then solve for the
   slopes on a unit-diagonal scaling.

Where both dimensions have too many levels for that matrix, conjugate gradients take the
effects out instead (``panelcraft.operators.absorption``).

Products are taken of deviations from group means, never of raw values, so
the sums stay well conditioned.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.operators.absorption import linked_sets, two_key_effects
from panelcraft.operators.distributions import (
    f_upper_tail,
    significance_stars,
    t_quantile,
    t_two_sided_p,
)
from panelcraft.session import cut_lineage

# Largest number of indicator levels the direct estimator accepts for the
# smaller panel dimension; the driver-side matrix has this many rows.  Panels
# beyond it are solved iteratively.
MAX_DUMMY_LEVELS = 4000
# A regressor whose variation left after the effects and earlier regressors
# is below this fraction of its own variation is treated as collinear.
COLLINEAR_TOLERANCE = 1e-9
# Largest estimated size in bytes of the per-group table (means and level
# indicators of every absorbed group of every model) that is broadcast to the
# rows; a larger table is joined with a shuffle.
BROADCAST_GROUP_BYTES = 64 << 20


# ---------------------------------------------------------------- trends


def linear_trend(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: ``n`` complete (x, y) pairs, OLS ``slope`` and ``intercept``.

    Slope and intercept are NULL with fewer than two points or no spread in x.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    agg = df.agg(
        F.regr_count(ys, xs).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_sxx(ys, xs).alias("sxx"),
    )
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0)
    return agg.select(
        F.col("n").cast("long").alias("n"),
        F.when(ok, F.col("slope")).alias("slope"),
        F.when(ok, F.col("intercept")).alias("intercept"),
    )


def grouped_trend(df: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Per group of ``by``: ``n`` complete (x, y) pairs, the first and last
    x, the OLS ``slope`` of y on x and its classical ``slope_std_error``.

    One grouped aggregate of Spark's ``regr_*`` sums; the slope is NULL with
    fewer than two points or no spread in x, its standard error with fewer
    than three points.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = xs.isNotNull() & ys.isNotNull()
    agg = df.groupBy(*by).agg(
        F.regr_count(ys, xs).alias("n"),
        F.min(F.when(both, F.col(x))).alias(f"first_{x}"),
        F.max(F.when(both, F.col(x))).alias(f"last_{x}"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_sxx(ys, xs).alias("sxx"),
        F.regr_syy(ys, xs).alias("syy"),
        F.regr_sxy(ys, xs).alias("sxy"),
    )
    spread = (F.col("n") >= 2) & (F.col("sxx") > 0)
    rss = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    se = F.sqrt(rss / (F.col("n") - 2) / F.col("sxx"))
    return agg.select(
        *by,
        F.col("n").cast("long").alias("n"),
        f"first_{x}",
        f"last_{x}",
        F.when(spread, F.col("slope")).alias("slope"),
        F.when(spread & (F.col("n") >= 3), se).alias("slope_std_error"),
    )


@F.pandas_udf(T.DoubleType())
def _t_quantiles(p: pd.Series, dof: pd.Series) -> pd.Series:
    """Student t quantiles, element by element (NaN where dof < 1)."""
    pairs = list(zip(p, dof))
    known = {(a, b): t_quantile(a, b) if b >= 1 else math.nan for a, b in set(pairs)}
    return pd.Series([known[pair] for pair in pairs], dtype="float64")


def grouped_trend_band(
    df: DataFrame,
    by: Sequence[str],
    x: str,
    y: str,
    level: float = 0.95,
    prediction: bool = False,
    leave_out: bool = False,
) -> DataFrame:
    """Per row with both x and y: its group's OLS line at x (``fit``) and the
    confidence band for the mean there (``lower``, ``upper``), or with
    ``prediction`` the band for a single new observation.  With ``leave_out``
    line and band are those that the group's other rows predict for the row,
    so an outlier does not widen its own band; that takes four points.

    The line's sums are window aggregates over each group, so this suits a
    table of a few rows per group (one per period, say); ``fit`` is NULL
    without two distinct x values, the band without three points.  The t
    quantile of each group's degrees of freedom is the only Python step,
    applied in Arrow batches to those final numbers.
    """
    w = Window.partitionBy(*by)
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    rows = df.where(xs.isNotNull() & ys.isNotNull())
    stats = rows.select(
        *by,
        F.col(x),
        F.col(y),
        F.regr_count(ys, xs).over(w).alias("__n"),
        F.regr_slope(ys, xs).over(w).alias("__slope"),
        F.regr_intercept(ys, xs).over(w).alias("__icept"),
        F.regr_avgx(ys, xs).over(w).alias("__avgx"),
        F.regr_sxx(ys, xs).over(w).alias("__sxx"),
        F.regr_syy(ys, xs).over(w).alias("__syy"),
        F.regr_sxy(ys, xs).over(w).alias("__sxy"),
    )
    n, sxx = F.col("__n"), F.col("__sxx")
    fit = F.col("__icept") + F.col("__slope") * xs
    rss = F.greatest(F.col("__syy") - F.col("__sxy") * F.col("__sxy") / sxx, F.lit(0.0))
    q = _t_quantiles(F.lit(0.5 + level / 2.0), (n - 2).cast("double"))
    spread = F.lit(1.0 if prediction else 0.0) + 1.0 / n + F.pow(xs - F.col("__avgx"), 2) / sxx
    half = q * F.sqrt(rss / (n - 2)) * F.sqrt(spread)
    line = (n >= 2) & (sxx > 0)
    band = line & (n >= 3)
    if leave_out:
        # Deleting a row moves the line by its residual times its leverage.
        weight = 1.0 - 1.0 / n - F.pow(xs - F.col("__avgx"), 2) / sxx
        residual = ys - fit
        others = F.greatest(rss - residual * residual / weight, F.lit(0.0))
        q = _t_quantiles(F.lit(0.5 + level / 2.0), (n - 3).cast("double"))
        half = q * F.sqrt(others / (n - 3)) / F.sqrt(weight)
        fit = ys - residual / weight
        line = line & (n >= 3) & (weight > 1e-9)
        band = line & (n >= 4)
    return stats.select(
        *by,
        F.col(x),
        F.col(y),
        F.when(line, fit).alias("fit"),
        F.when(band, fit - half).alias("lower"),
        F.when(band, fit + half).alias("upper"),
    )


BAND_SCHEMA = T.StructType(
    [
        T.StructField("point", T.IntegerType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("fit", T.DoubleType()),
        T.StructField("lower", T.DoubleType()),
        T.StructField("upper", T.DoubleType()),
    ]
)


def trend_band(
    spark: SparkSession,
    df: DataFrame,
    x: str,
    y: str,
    points: int = 80,
    level: float = 0.95,
) -> DataFrame:
    """Fitted OLS line and confidence band for the mean at evenly spaced x.

    One Spark aggregate produces the line's sufficient statistics (one row);
    the t quantile is computed from its count, and the ``points`` output rows
    are generated by Spark from those scalars.  Empty with fewer than three
    points or no spread in x.
    """
    xs, ys = F.col(x).cast("double"), F.col(y).cast("double")
    both = xs.isNotNull() & ys.isNotNull()
    stats = df.agg(
        F.regr_count(ys, xs).alias("n"),
        F.regr_slope(ys, xs).alias("slope"),
        F.regr_intercept(ys, xs).alias("intercept"),
        F.regr_avgx(ys, xs).alias("avgx"),
        F.regr_sxx(ys, xs).alias("sxx"),
        F.regr_syy(ys, xs).alias("syy"),
        F.regr_sxy(ys, xs).alias("sxy"),
        F.min(F.when(both, xs)).alias("xmin"),
        F.max(F.when(both, xs)).alias("xmax"),
    ).first()
    n = int(stats["n"] or 0)
    sxx = stats["sxx"]
    if n < 3 or sxx is None or not sxx > 0:
        return spark.createDataFrame([], BAND_SCHEMA)
    rss = max(stats["syy"] - stats["sxy"] ** 2 / sxx, 0.0)
    s = math.sqrt(rss / (n - 2))
    q = t_quantile(0.5 + level / 2.0, n - 2)
    xmin, xmax = stats["xmin"], stats["xmax"]
    step = (xmax - xmin) / (points - 1) if points > 1 else 0.0
    px = F.lit(xmin) + F.col("id").cast("double") * F.lit(step)
    fit = F.lit(stats["intercept"]) + F.lit(stats["slope"]) * px
    half = F.lit(q * s) * F.sqrt(
        F.lit(1.0 / n) + F.pow(px - F.lit(stats["avgx"]), 2) / F.lit(sxx)
    )
    return spark.range(points).select(
        F.col("id").cast("int").alias("point"),
        px.alias("x"),
        fit.alias("fit"),
        (fit - half).alias("lower"),
        (fit + half).alias("upper"),
    )


# ---------------------------------------------------------- fixed effects


@dataclass
class FixedEffectsFit:
    """Result of ``fixed_effects``: coefficients, fit statistics, and what is
    needed to compute residuals on Spark."""

    y: str
    xs: list[str]
    unit: str
    time: str
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    n_obs: int
    n_units: int
    n_periods: int
    rss: float
    tss: float
    df_model: int
    df_resid: int
    effects_rank: int
    sample: DataFrame = field(repr=False)
    absorbed: str = ""
    dummied: str = ""
    level_effects: dict = field(default_factory=dict, repr=False)
    column_effects: dict = field(default_factory=dict, repr=False)
    xx_inverse: object = field(default=None, repr=False)
    stacked: DataFrame | None = field(default=None, repr=False)
    model_index: int = 0
    columns: list[str] = field(default_factory=list, repr=False)
    weight: str | None = None

    @property
    def stars(self) -> list[str]:
        return [significance_stars(p) for p in self.p_value]

    @property
    def r2(self) -> float | None:
        return _finite(1.0 - self.rss / self.tss) if self.tss > 0 else None

    @property
    def adj_r2(self) -> float | None:
        r2 = self.r2
        if r2 is None:
            return None
        return _finite(1.0 - (1.0 - r2) * (self.n_obs - 1) / self.df_resid)

    @property
    def f_stat(self) -> float | None:
        if self.df_model <= 0 or self.rss <= 0:
            return None
        return _finite(((self.tss - self.rss) / self.df_model) / (self.rss / self.df_resid))

    @property
    def f_p_value(self) -> float | None:
        f = self.f_stat
        if f is None:
            return None
        return _finite(f_upper_tail(f, self.df_model, self.df_resid))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per regressor, in the given order."""
        rows = [
            (term, est, se, t, p, star)
            for term, est, se, t, p, star in zip(
                self.xs, self.estimate, self.std_error, self.t_value, self.p_value,
                self.stars,
            )
        ]
        return spark.createDataFrame(rows, COEFFICIENT_SCHEMA)

    def statistics_row(self) -> dict:
        return {
            "n_obs": self.n_obs,
            "n_units": self.n_units,
            "n_periods": self.n_periods,
            "r2": self.r2,
            "adj_r2": self.adj_r2,
            "f_stat": self.f_stat,
            "f_p_value": self.f_p_value,
            "df_model": self.df_model,
            "df_resid": self.df_resid,
        }

    def residuals(self) -> DataFrame:
        """Per sample row: ``unit, time, y, fitted, residual`` (lazy, on Spark).

        The residual is the response minus the fitted slopes and dummied-level
        effects, in deviations from the absorbed group's mean; it is unique
        even when individual effects are not.
        """
        return residuals_many({"": self}).drop("model")

    def clustered_errors(self, cluster: str | None = None) -> dict:
        """Cluster-robust standard errors (clusters: ``cluster``, default the
        unit), with the usual small-sample factor
        ``G / (G - 1) * (n - 1) / (n - k)`` and t tests on ``G - 1`` degrees
        of freedom.

        On Spark, each regressor is freed of both effects row by row (its
        dummied-level effects, then its absorbed-group mean), scores
        ``x * residual`` are summed per cluster, and one aggregate sums their
        outer products; the driver receives a k-by-k matrix.
        """
        return clustered_errors_many({"": self}, cluster)[""]


def _by_stack(fits: Mapping[str, FixedEffectsFit]) -> list[list[str]]:
    """Names of the fits grouped by the stacked rows they were fitted on."""
    groups: dict[int, list[str]] = {}
    for name, fit in fits.items():
        groups.setdefault(id(fit.stacked), []).append(name)
    return list(groups.values())


def _adjusted_rows(fits: Mapping[str, FixedEffectsFit], names: list[str]) -> DataFrame:
    """The stacked rows of the named fits (which share them), with
    ``__e`` = response minus fitted slopes and level effects, and ``__a{c}`` =
    each regressor minus its level effects, before the absorbed-group means
    are taken out.

    The coefficients travel as a small table, one row per model and dummied
    level, joined to the rows by broadcast; its size is bounded by the number
    of models times the level limit, not by the data.
    """
    first = fits[names[0]]
    stacked, cols, dummied = first.stacked, first.columns, first.dummied
    regressors = cols[:-1]
    levels = sorted({v for name in names for v in fits[name].level_effects}, key=_sort_key)
    table = []
    for pos, name in enumerate(names):
        fit = fits[name]
        beta = {x: b for x, b in zip(fit.xs, fit.estimate) if b is not None}
        for v in levels:
            row = [fit.model_index, v, pos, fit.level_effects.get(v, 0.0)]
            row += [float(beta.get(c, 0.0)) for c in regressors]
            row += [fit.column_effects.get(c, {}).get(v, 0.0) for c in regressors]
            table.append(row)
    schema = T.StructType(
        [
            T.StructField("__model", T.IntegerType()),
            T.StructField(dummied, stacked.schema[dummied].dataType),
            T.StructField("__fit", T.IntegerType()),
            T.StructField("__gy", T.DoubleType()),
        ]
        + [T.StructField(f"__b{a}", T.DoubleType()) for a in range(len(regressors))]
        + [T.StructField(f"__c{a}", T.DoubleType()) for a in range(len(regressors))]
    )
    coefs = stacked.sparkSession.createDataFrame(table, schema)
    wanted = [fits[name].model_index for name in names]
    rows = stacked.where(F.col("__model").isin(wanted)).join(
        F.broadcast(coefs), ["__model", dummied], "inner"
    )
    e = F.col(cols[-1]) - F.col("__gy")
    for a, c in enumerate(regressors):
        e = e - F.col(f"__b{a}") * F.col(c)
    return rows.select(
        "__fit",
        F.col(first.unit),
        F.col(first.time),
        F.col("__w"),
        F.col(first.absorbed).alias("__g"),
        F.col(cols[-1]).alias("__y"),
        e.alias("__e"),
        *[(F.col(c) - F.col(f"__c{a}")).alias(f"__a{a}") for a, c in enumerate(regressors)],
    )


def _sort_key(v):
    return (v is None, v)


def _group_means(rows: DataFrame, fits, names, value_cols: list[str]) -> DataFrame:
    """Per (fit, absorbed group): the (weighted) means of ``value_cols``, broadcast when
    the exact number of groups over all fits is small."""
    if any(fits[n].weight for n in names):
        stats = [
            (F.sum(F.col("__w") * F.col(c)) / F.sum("__w")).alias(f"{c}_m") for c in value_cols
        ]
    else:
        stats = [F.avg(c).alias(f"{c}_m") for c in value_cols]
    means = rows.groupBy("__fit", "__g").agg(*stats)
    n_groups = sum(
        fits[n].n_units if fits[n].absorbed == fits[n].unit else fits[n].n_periods
        for n in names
    )
    if n_groups * (len(value_cols) + 2) * 8 <= BROADCAST_GROUP_BYTES:
        means = F.broadcast(means)
    return means


def residuals_many(fits: Mapping[str, FixedEffectsFit]) -> DataFrame:
    """``model, unit, time, y, fitted, residual`` for every row of every
    fit's sample: one Spark job whatever the number of fits."""
    parts = []
    for names in _by_stack(fits):
        rows = _adjusted_rows(fits, names)
        means = _group_means(rows, fits, names, ["__e"])
        joined = rows.join(means, ["__fit", "__g"], "inner")
        residual = F.col("__e") - F.col("__e_m")
        label = F.create_map(*[x for pos, n in enumerate(names) for x in (F.lit(pos), F.lit(n))])
        first = fits[names[0]]
        parts.append(
            joined.select(
                label[F.col("__fit")].alias("model"),
                F.col(first.unit),
                F.col(first.time),
                F.col("__y").alias("y"),
                (F.col("__y") - residual).alias("fitted"),
                residual.alias("residual"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def clustered_errors_many(
    fits: Mapping[str, FixedEffectsFit], cluster: str | None = None
) -> dict[str, dict]:
    """``clustered_errors`` of several fits, with one Spark job for all
    fits that share stacked rows.

    ``cluster`` is the unit (default) or the period column.  Per fit and
    cluster the scores of every regressor are summed, and one aggregate keyed
    by the fit sums their outer products; the driver slices each fit's
    identified regressors out of that small matrix.
    """
    out = {
        name: {
            "std_error": [None] * len(fit.xs),
            "t_value": [None] * len(fit.xs),
            "p_value": [None] * len(fit.xs),
            "n_clusters": 0,
        }
        for name, fit in fits.items()
    }
    for names in _by_stack(fits):
        first = fits[names[0]]
        by = cluster or first.unit
        if by not in (first.unit, first.time):
            raise ValueError("clusters must be the unit or the period column")
        regressors = first.columns[:-1]
        width = len(regressors)
        rows = _adjusted_rows(fits, names)
        values = ["__e"] + [f"__a{a}" for a in range(width)]
        means = _group_means(rows, fits, names, values)
        joined = rows.join(means, ["__fit", "__g"], "inner")
        dev_e = F.col("__e") - F.col("__e_m")
        if first.weight:
            dev_e = F.col("__w") * dev_e
        per_cluster = joined.groupBy("__fit", F.col(by).alias("__cl")).agg(
            *[
                F.sum((F.col(f"__a{a}") - F.col(f"__a{a}_m")) * dev_e).alias(f"s{a}")
                for a in range(width)
            ]
        )
        meat_terms = [
            F.sum(F.col(f"s{a}") * F.col(f"s{b}")).alias(f"m{a}_{b}")
            for a in range(width)
            for b in range(a, width)
        ]
        totals = per_cluster.groupBy("__fit").agg(F.count(F.lit(1)).alias("G"), *meat_terms)
        for row in totals.collect():
            name = names[row["__fit"]]
            fit, res = fits[name], out[name]
            picked = [j for j, b in enumerate(fit.estimate) if b is not None]
            where = [regressors.index(fit.xs[j]) for j in picked]
            k = len(picked)
            meat = np.zeros((k, k))
            for i, a in enumerate(where):
                for j, b in enumerate(where):
                    meat[i, j] = row[f"m{min(a, b)}_{max(a, b)}"]
            g = int(row["G"])
            res["n_clusters"] = g
            if not k or g < 2 or fit.n_obs <= k:
                continue
            inv = np.asarray(fit.xx_inverse)
            factor = g / (g - 1) * (fit.n_obs - 1) / (fit.n_obs - k)
            cov = factor * inv @ meat @ inv
            for pos, j in enumerate(picked):
                se = math.sqrt(max(cov[pos, pos], 0.0))
                res["std_error"][j] = se
                if se > 0:
                    t = fit.estimate[j] / se
                    res["t_value"][j] = t
                    res["p_value"][j] = _finite(t_two_sided_p(t, g - 1))
    return out


COEFFICIENT_SCHEMA = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("estimate", T.DoubleType()),
        T.StructField("std_error", T.DoubleType()),
        T.StructField("t_value", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("stars", T.StringType()),
    ]
)


def _finite(v):
    if v is None:
        return None
    v = float(v)
    return v if math.isfinite(v) else None


def fixed_effects(
    df: DataFrame,
    y: str,
    xs: Sequence[str],
    unit: str,
    time: str,
    max_dummy_levels: int = MAX_DUMMY_LEVELS,
    weight: str | None = None,
) -> FixedEffectsFit:
    """Two-way fixed-effects least squares of ``y`` on ``xs``.

    With ``weight``, weighted least squares: each row counts with that
    positive weight (rows with a NULL or non-positive weight are left out),
    group means are weighted, and standard errors are the classical WLS ones.

    Raises ``ValueError`` on a repeated (unit, time) key, an empty sample or
    ``df_resid <= 0``.  A regressor collinear with the effects or with
    earlier regressors gets NULL statistics and is not counted in ``k``.
    """
    return fixed_effects_many(df, y, {"": xs}, unit, time, max_dummy_levels, weight)[""]


def fixed_effects_many(
    df: DataFrame,
    y: str,
    specs: Mapping[str, Sequence[str]],
    unit: str,
    time: str,
    max_dummy_levels: int = MAX_DUMMY_LEVELS,
    weight: str | None = None,
) -> dict[str, FixedEffectsFit]:
    """Fit several two-way fixed-effects models of ``y`` in one pass.

    ``specs`` maps a model name to its regressors.  Each model has its own
    sample (the rows with no NULL in the keys, ``y`` or its regressors), so a
    row is repeated once per model whose sample holds it, tagged with the
    model, and every aggregate is keyed by the model as well.  Whatever the
    number of models, the work is two Spark jobs: the distinct levels of both
    keys (each capped just above the level limit), then the two aggregates
    that produce each model's cross-product blocks.

    ``weight`` is as in ``fixed_effects``.  Raises ``ValueError`` as
    ``fixed_effects`` does, for the first model that fails.
    """
    names = list(specs)
    cols: list[str] = []
    for name in names:
        for c in specs[name]:
            if c not in cols and c != y:
                cols.append(c)
    cols.append(y)
    m = len(cols)
    uses = {c: [i for i, name in enumerate(names) if c == y or c in specs[name]] for c in cols}

    keys_ok = F.col(unit).isNotNull() & F.col(time).isNotNull()
    w = F.lit(1.0) if weight is None else F.col(weight).cast("double")
    if weight is not None:
        keys_ok = keys_ok & w.isNotNull() & (w > 0)
    tags = []
    for i, name in enumerate(names):
        ok = keys_ok
        for c in [*specs[name], y]:
            ok = ok & F.col(c).isNotNull()
        tags.append(F.when(ok, F.lit(i)))
    tagged = df.select(
        F.col(unit),
        F.col(time),
        *[F.col(c).cast("double").alias(c) for c in cols],
        w.alias("__w"),
        F.filter(F.array(*tags), lambda v: v.isNotNull()).alias("__models"),
    ).where(F.size("__models") > 0)
    exploded = tagged.select(
        F.col(unit), F.col(time), *cols, "__w", F.explode("__models").alias("__model")
    )
    # A column outside a model's specification is zero in that model's rows,
    # so it adds nothing to that model's sums.
    stacked = exploded.select(
        F.col("__model"),
        F.col(unit),
        F.col(time),
        *[
            (
                F.col(c)
                if len(uses[c]) == len(names)
                else F.when(F.col("__model").isin(uses[c]), F.col(c)).otherwise(F.lit(0.0))
            ).alias(c)
            for c in cols
        ],
        F.col("__w"),
    )

    # One job gives the distinct values of both keys, each capped just above
    # the level limit: the smaller key's levels exactly, and whether the
    # other key exceeds the limit.
    cap = max_dummy_levels + 1
    key_types = {c: tagged.schema[c].dataType for c in (unit, time)}

    def capped(side, key, other):
        return (
            tagged.select(
                F.lit(side).alias("__side"),
                F.col(key).alias("__u" if key == unit else "__t"),
                F.lit(None).cast(key_types[other]).alias("__t" if key == unit else "__u"),
            )
            .distinct()
            .limit(cap)
        )

    seen = capped(0, unit, time).unionByName(capped(1, time, unit)).collect()
    unit_levels = sorted((r["__u"] for r in seen if r["__side"] == 0), key=_sort_key)
    time_levels = sorted((r["__t"] for r in seen if r["__side"] == 1), key=_sort_key)
    if not unit_levels:
        raise ValueError("empty sample: every row has a NULL key, response or regressor")
    if min(len(unit_levels), len(time_levels)) > max_dummy_levels:
        return {
            name: _fit_many_levels(stacked, i, y, list(specs[name]), unit, time, cols, weight)
            for i, name in enumerate(names)
        }
    if len(time_levels) <= len(unit_levels):
        absorbed, dummied, levels, absorbed_seen = unit, time, time_levels, len(unit_levels)
    else:
        absorbed, dummied, levels, absorbed_seen = time, unit, unit_levels, len(time_levels)
    L = len(levels)

    # Keys are unique, so a group has at most one row per dummied level and
    # the indicator blocks of the cross-product matrix reduce to sums over
    # the rows of each level:
    #   G_DD[l, j] = (rows at l) [l == j] - sum over rows at l of has_j / n_g
    #   G_Dz[l, a] = sum over rows at l of (z_a - group mean of z_a)
    #   G_zz[a, b] = sum over rows of the product of the group deviations
    # with has_j = 1 when the row's absorbed group has a row at level j.  A
    # group with more rows than levels present holds a repeated key.  With
    # weights every sum is weighted, group means are weighted means, n_g is
    # the group's total weight W_g and has_j is the weight of its row at j.
    q = [f"`{c}`" for c in cols]
    # Unweighted fits use the plain forms (no multiplications by one), which
    # keep the generated aggregation code small.
    weighted = weight is not None
    wt = "__w * " if weighted else ""
    group_stats = [
        F.count(F.lit(1)).cast("double").alias("__n"),
        (F.sum("__w") if weighted else F.count(F.lit(1)).cast("double")).alias("__wsum"),
    ]
    group_stats += [
        (F.sum(F.col("__w") * F.col(c)) / F.sum("__w") if weighted else F.avg(c)).alias(
            f"__m{a}"
        )
        for a, c in enumerate(cols)
    ]
    def has_level(v):
        at = F.col(dummied) == F.lit(v)
        return F.when(at, F.col("__w")).otherwise(F.lit(0.0)) if weighted else at.cast("double")

    group_stats += [F.max(has_level(v)).alias(f"__h{i}") for i, v in enumerate(levels)]
    groups = stacked.groupBy("__model", absorbed).agg(*group_stats)
    flag = "CAST(__h{} > 0 AS DOUBLE)" if weighted else "__h{}"
    present = F.expr(" + ".join(flag.format(j) for j in range(L))) if L else F.lit(0.0)
    groups = groups.withColumn("__k", present)
    # The group table is broadcast only when the absorbed key is known to be
    # small; otherwise adaptive execution picks the join from its real size.
    group_bytes = absorbed_seen * len(names) * (m + L + 4) * 8
    if absorbed_seen <= max_dummy_levels and group_bytes <= BROADCAST_GROUP_BYTES:
        groups = F.broadcast(groups)
    rows = stacked.join(groups, ["__model", absorbed], "inner")
    by_level = [
        F.expr("count(1)").alias("__c"),
        F.expr("sum(__w)" if weighted else "count(1)").alias("__cw"),
        F.expr("sum(1.0 / __n)").alias("__g"),
        F.expr("max(__n - __k)").alias("__rep"),
    ]
    by_level += [F.expr(f"sum({wt}{q[a]})").alias(f"s{a}") for a in range(m)]
    by_level += [F.expr(f"sum({wt}{q[a]} * {q[a]})").alias(f"sq{a}") for a in range(m)]
    by_level += [F.expr(f"sum({wt}({q[a]} - __m{a}))").alias(f"dz{a}") for a in range(m)]
    by_level += [F.expr(f"sum({wt}__h{j} / __wsum)").alias(f"w{j}") for j in range(L)]
    by_level += [
        F.expr(f"sum({wt}({q[a]} - __m{a}) * ({q[b]} - __m{b}))").alias(f"zz{a}_{b}")
        for a in range(m)
        for b in range(a, m)
    ]
    per_model: dict[int, dict] = {i: {} for i in range(len(names))}
    for r in rows.groupBy("__model", dummied).agg(*by_level).collect():
        per_model[r["__model"]][r[dummied]] = r

    fits = {}
    for i, name in enumerate(names):
        own = [cols.index(c) for c in specs[name]] + [m - 1]
        fits[name] = _solve(
            per_model[i],
            levels,
            own,
            m,
            y=y,
            xs=list(specs[name]),
            unit=unit,
            time=time,
            absorbed=absorbed,
            dummied=dummied,
            sample=stacked.where(F.col("__model") == i).select(
                F.col(unit), F.col(time), *[F.col(cols[a]) for a in own]
            ),
        )
        fits[name].stacked = stacked
        fits[name].model_index = i
        fits[name].columns = cols
        fits[name].weight = weight
    return fits


def independent_columns(products: np.ndarray, raw: np.ndarray) -> list[int]:
    """Positions of the regressors that neither the effects nor earlier regressors determine.

    ``products``: their cross products with the effects taken out; ``raw``: each one's
    variation before that.
    """
    chosen: list[int] = []
    for j in range(len(products)):
        left = products[j, j]
        if chosen:
            cross = products[chosen, j]
            left = left - cross @ np.linalg.solve(products[np.ix_(chosen, chosen)], cross)
        if left > COLLINEAR_TOLERANCE * max(raw[j], 0.0) and left > 0:
            chosen.append(j)
    return chosen


def _solve(per_level, levels, own, m, *, y, xs, unit, time, absorbed, dummied, sample):
    """Solve one model from its per-level sums (driver side, small)."""
    n = int(sum(r["__c"] for r in per_level.values()))
    if n == 0:
        raise ValueError("empty sample: every row has a NULL key, response or regressor")
    if max(r["__rep"] for r in per_level.values()) > 0:
        raise ValueError(f"repeated ({unit}, {time}) key in the regression sample")
    n_absorbed = int(round(sum(r["__g"] for r in per_level.values())))
    n_dummied = len(per_level)
    if absorbed == unit:
        n_units, n_periods = n_absorbed, n_dummied
    else:
        n_units, n_periods = n_dummied, n_absorbed
    mo, L = len(own), len(levels)
    # Total variation of each column around its mean: the yardstick for
    # deciding that a regressor has no variation left (collinearity).
    total_weight = sum(r["__cw"] for r in per_level.values())
    sums = np.array([sum(r[f"s{a}"] for r in per_level.values()) for a in own])
    squares = np.array([sum(r[f"sq{a}"] for r in per_level.values()) for a in own])
    raw = np.maximum(squares - sums**2 / total_weight, 0.0)

    dd = np.zeros((L, L))
    dz = np.zeros((L, mo))
    zz = np.zeros((mo, mo))
    for i, v in enumerate(levels):
        r = per_level.get(v)
        if r is None:
            continue
        dd[i, i] += r["__cw"]
        for j in range(L):
            dd[i, j] -= r[f"w{j}"]
        for pa, a in enumerate(own):
            dz[i, pa] = r[f"dz{a}"]
            for pb, b in enumerate(own):
                lo, hi = min(a, b), max(a, b)
                zz[pa, pb] += r[f"zz{lo}_{hi}"]
    dd = (dd + dd.T) / 2.0

    if L:
        eig = np.linalg.eigvalsh(dd)
        top = max(float(np.max(np.abs(eig))), 1.0)
        rank_d = int(np.sum(eig > top * 1e-10))
        dd_pinv = np.linalg.pinv(dd, rcond=1e-10, hermitian=True)
        s = zz - dz.T @ dd_pinv @ dz
    else:
        rank_d, dd_pinv, s = 0, np.zeros((0, 0)), zz
    return _fitted(
        s,
        raw,
        dd_pinv @ dz,
        levels,
        y=y,
        xs=xs,
        unit=unit,
        time=time,
        absorbed=absorbed,
        dummied=dummied,
        sample=sample,
        n_obs=n,
        n_units=n_units,
        n_periods=n_periods,
        effects_rank=n_absorbed + rank_d,
    )


def _fit_many_levels(stacked, index, y, xs, unit, time, cols, weight) -> FixedEffectsFit:
    """Fit one model of a panel whose dimensions both have very many levels."""
    own = [*xs, y]
    sample = stacked.where(F.col("__model") == index).select(unit, time, *[F.col(c) for c in dict.fromkeys(own)], "__w")
    rows = cut_lineage(sample)
    products = [(a, b) for a in range(len(own)) for b in range(a, len(own))]
    w = F.col("__w")
    totals = rows.agg(
        F.count(F.lit(1)),
        F.count_distinct(unit),
        F.count_distinct(time),
        F.count_distinct(unit, time),
        F.sum(w),
        *[F.sum(w * F.col(c)) for c in own],
        *[F.sum(w * F.col(c) * F.col(c)) for c in own],
    ).first()
    n, n_units, n_periods, n_keys, total_weight = totals[:5]
    if n == 0:
        raise ValueError("empty sample: every row has a NULL key, response or regressor")
    if n_keys < n:
        raise ValueError(f"repeated ({unit}, {time}) key in the regression sample")
    sums, squares = np.array(totals[5 : 5 + len(own)]), np.array(totals[5 + len(own) :])
    absorbed, dummied = (unit, time) if n_periods <= n_units else (time, unit)
    found = two_key_effects(rows, dict.fromkeys(own), absorbed, dummied, "__w")
    left = found.residuals(rows, list(dict.fromkeys(own)))
    values = left.agg(*[F.sum(w * F.col(own[a]) * F.col(own[b])) for a, b in products]).first()
    s = np.zeros((len(own), len(own)))
    for (a, b), value in zip(products, values):
        s[a, b] = s[b, a] = value
    fit = _fitted(
        s,
        np.maximum(squares - sums**2 / total_weight, 0.0),
        found.effects[own].to_numpy(),
        list(found.effects.index),
        y=y,
        xs=xs,
        unit=unit,
        time=time,
        absorbed=absorbed,
        dummied=dummied,
        sample=rows.drop("__w"),
        n_obs=n,
        n_units=n_units,
        n_periods=n_periods,
        effects_rank=n_units + n_periods - linked_sets(rows, absorbed, dummied),
    )
    fit.stacked, fit.model_index, fit.columns, fit.weight = stacked, index, cols, weight
    return fit


def _fitted(s, raw, effects, levels, *, xs, n_obs, effects_rank, **described) -> FixedEffectsFit:
    """Solve for the slopes from ``s``, the cross products of regressors and response with
    both effects taken out.  ``effects`` has each level's effect on each of them."""
    k_all = len(xs)
    sxx, sxy, syy = s[:k_all, :k_all], s[:k_all, k_all], float(s[k_all, k_all])
    chosen = independent_columns(sxx, raw)

    k = len(chosen)
    df_resid = n_obs - effects_rank - k
    if df_resid <= 0:
        raise ValueError(f"no residual degrees of freedom (df = {df_resid})")

    estimate: list[float | None] = [None] * k_all
    std_error: list[float | None] = [None] * k_all
    t_value: list[float | None] = [None] * k_all
    p_value: list[float | None] = [None] * k_all
    rss = syy
    beta = np.zeros(0)
    if k:
        sub = sxx[np.ix_(chosen, chosen)]
        d = 1.0 / np.sqrt(np.diag(sub))
        scaled = sub * np.outer(d, d)
        inv = np.linalg.inv(scaled) * np.outer(d, d)
        beta = inv @ sxy[chosen]
        rss = syy - float(beta @ sxy[chosen])
    rss = max(rss, 0.0)
    sigma2 = rss / df_resid
    for pos, j in enumerate(chosen):
        est = float(beta[pos])
        se = math.sqrt(max(inv[pos, pos] * sigma2, 0.0))
        estimate[j] = est
        std_error[j] = se
        if se > 0:
            t = est / se
            t_value[j] = t
            p_value[j] = _finite(t_two_sided_p(t, df_resid))

    full_beta = np.zeros(k_all)
    full_beta[chosen] = beta
    own_effects = effects[:, k_all] - effects[:, :k_all] @ full_beta
    return FixedEffectsFit(
        xs=xs,
        estimate=estimate,
        std_error=std_error,
        t_value=t_value,
        p_value=p_value,
        n_obs=n_obs,
        rss=rss,
        tss=max(syy, 0.0),
        df_model=k,
        df_resid=df_resid,
        effects_rank=effects_rank,
        level_effects=dict(zip(levels, own_effects.tolist())),
        column_effects={
            name: dict(zip(levels, effects[:, pos].tolist())) for pos, name in enumerate([*xs, described["y"]])
        },
        xx_inverse=inv if k else None,
        **described,
    )


STATISTICS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("n_units", T.LongType()),
        T.StructField("n_periods", T.LongType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("adj_r2", T.DoubleType()),
        T.StructField("f_stat", T.DoubleType()),
        T.StructField("f_p_value", T.DoubleType()),
        T.StructField("df_model", T.LongType()),
        T.StructField("df_resid", T.LongType()),
    ]
)


def fit_statistics(spark: SparkSession, fits: dict[str, FixedEffectsFit]) -> DataFrame:
    """One row of fit statistics per named model."""
    rows = []
    for name, fit in fits.items():
        s = fit.statistics_row()
        rows.append((name, *[s[f.name] for f in STATISTICS_SCHEMA.fields[1:]]))
    return spark.createDataFrame(rows, STATISTICS_SCHEMA)


def compare_models(
    spark: SparkSession,
    fits: dict[str, FixedEffectsFit],
    terms: Sequence[str],
    column_names: Sequence[str],
    statistics: Sequence[str] = ("n_obs", "r2", "adj_r2", "f_stat", "df_resid"),
) -> DataFrame:
    """Side-by-side table: per term an ``estimate`` and a ``std_error`` row,
    then one ``value`` row per fit statistic; one column per model, NULL where
    a model omits or cannot identify a term."""
    models = list(fits.values())
    rows = []
    for term in terms:
        for stat in ("estimate", "std_error"):
            values = []
            for fit in models:
                if term in fit.xs:
                    v = getattr(fit, stat)[fit.xs.index(term)]
                    values.append(None if v is None else float(v))
                else:
                    values.append(None)
            rows.append((term, stat, *values))
    for stat in statistics:
        values = []
        for fit in models:
            v = fit.statistics_row()[stat]
            values.append(None if v is None else float(v))
        rows.append((stat, "value", *values))
    schema = T.StructType(
        [T.StructField("term", T.StringType()), T.StructField("statistic", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in column_names]
    )
    return spark.createDataFrame(rows, schema)
