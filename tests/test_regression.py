"""Two-way fixed effects, linear trend and band against NumPy least squares
on explicit unit and period indicators."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.operators.distributions import f_upper_tail, t_quantile, t_two_sided_p
from panelcraft.operators.regression import fixed_effects, linear_trend, trend_band
from panelcraft.plans import models, panel
from panelcraft.sources.tables import read_persons
from tests.conftest import data_dir


def planted_rows(units=6, periods=5):
    rows = []
    for u in range(1, units + 1):
        for t in range(1, periods + 1):
            if (u + 2 * t) % 7 == 0:
                continue
            x1 = (u * t) % 5
            x2 = (u * u + 3 * u * t + t) % 7
            rows.append((u, t, float(x1), float(x2), 2.0 * x1 - 0.5 * x2 + 10 * u + t * t))
    return rows


def planted(spark, **kw):
    return spark.createDataFrame(planted_rows(**kw), "u int, t int, x1 double, x2 double, y double")


def dummy_fit(units, times, X, y):
    """OLS of y on X plus all unit indicators and all but one period indicator."""
    ulev, tlev = sorted(set(units)), sorted(set(times))
    D = np.column_stack(
        [np.array([1.0 if u == lv else 0.0 for u in units]) for lv in ulev]
        + [np.array([1.0 if t == lv else 0.0 for t in times]) for lv in tlev[1:]]
    )
    Z = np.column_stack([X, D])
    scale = 1.0 / np.linalg.norm(Z, axis=0)
    u_, s_, vt = np.linalg.svd(Z * scale, full_matrices=False)
    keep = s_ > s_[0] * 1e-12
    coef = scale * (vt[keep].T @ ((u_[:, keep].T @ y) / s_[keep]))
    resid = y - Z @ coef
    df = len(y) - int(keep.sum())
    sigma2 = resid @ resid / df
    v = vt[keep].T / s_[keep]
    cov = sigma2 * np.outer(scale, scale) * (v @ v.T)
    k = X.shape[1]
    effects_coef, *_ = np.linalg.lstsq(D, y, rcond=None)
    tss = np.sum((y - D @ effects_coef) ** 2)
    return coef[:k], np.sqrt(np.diag(cov)[:k]), resid, df, tss


def test_planted_slopes_are_recovered(spark):
    fit = fixed_effects(planted(spark), "y", ["x1", "x2"], "u", "t")
    assert fit.estimate[0] == pytest.approx(2.0, abs=1e-9)
    assert fit.estimate[1] == pytest.approx(-0.5, abs=1e-9)
    assert fit.df_resid == 13
    assert fit.rss == pytest.approx(0.0, abs=1e-8)


@pytest.mark.parametrize("extra", ["2 * x1", "u"])
def test_collinear_regressor_gets_null(spark, extra):
    df = planted(spark).withColumn("x3", F.expr(extra).cast("double"))
    fit = fixed_effects(df, "y", ["x1", "x2", "x3"], "u", "t")
    assert fit.estimate[2] is None and fit.std_error[2] is None
    assert fit.df_model == 2
    assert fit.estimate[0] == pytest.approx(2.0, abs=1e-8)


def test_repeated_key_raises(spark):
    df = planted(spark)
    with pytest.raises(ValueError):
        fixed_effects(df.unionByName(df.limit(1)), "y", ["x1", "x2"], "u", "t")


@pytest.mark.parametrize("units,periods", [(9, 5), (3, 12)])
def test_matches_dummy_least_squares(spark, units, periods):
    rng = np.random.default_rng(7 + units)
    rows = []
    for u in range(units):
        for t in range(periods):
            if rng.random() < 0.2:
                continue  # unbalanced: drop a fifth of the cells
            x1, x2 = rng.normal(), rng.normal() * 3 + u
            y = 1.5 * x1 - 0.7 * x2 + u * 0.3 + t * t * 0.1 + rng.normal()
            rows.append((u, 2000 + t, x1, x2, y))
    df = spark.createDataFrame(rows, "u int, t int, x1 double, x2 double, y double")
    fit = fixed_effects(df, "y", ["x1", "x2"], "u", "t")
    arr = np.array([r[2:] for r in rows])
    coef, se, resid, dof, tss = dummy_fit(
        [r[0] for r in rows], [r[1] for r in rows], arr[:, :2], arr[:, 2]
    )
    assert fit.df_resid == dof
    np.testing.assert_allclose(fit.estimate, coef, rtol=1e-8)
    np.testing.assert_allclose(fit.std_error, se, rtol=1e-8)
    assert fit.rss == pytest.approx(float(resid @ resid), rel=1e-8)
    assert fit.tss == pytest.approx(float(tss), rel=1e-8)
    got = {(r["u"], r["t"]): r["residual"] for r in fit.residuals().collect()}
    for row, e in zip(rows, resid):
        assert got[(row[0], row[1])] == pytest.approx(e, abs=1e-8)


def test_fit_statistics_formulas(spark):
    rng = np.random.default_rng(3)
    rows = [
        (u, t, float(rng.normal()), float(rng.normal() + u * t * 0.01 + rng.normal()))
        for u in range(8)
        for t in range(6)
    ]
    df = spark.createDataFrame(rows, "u int, t int, x double, y double")
    fit = fixed_effects(df, "y", ["x"], "u", "t")
    r2 = 1 - fit.rss / fit.tss
    assert fit.r2 == pytest.approx(r2)
    assert fit.adj_r2 == pytest.approx(1 - (1 - r2) * (fit.n_obs - 1) / fit.df_resid)
    f = ((fit.tss - fit.rss) / 1) / (fit.rss / fit.df_resid)
    assert fit.f_stat == pytest.approx(f)
    assert fit.f_p_value == pytest.approx(f_upper_tail(f, 1, fit.df_resid))
    t = fit.estimate[0] / fit.std_error[0]
    assert fit.p_value[0] == pytest.approx(t_two_sided_p(t, fit.df_resid))


def test_real_panel_models_match_dummy_least_squares(spark):
    pnl = panel.state_year_panel(read_persons(spark, data_dir("sf0.01"))).cache()
    pdf = pnl.toPandas()
    for name, xs in models.MODEL_SPECS.items():
        fit = models.fit_model(pnl, name)
        sample = pdf.dropna(subset=["statefip", "year", models.RESPONSE, *xs])
        coef, se, resid, dof, _ = dummy_fit(
            list(sample["statefip"]),
            list(sample["year"]),
            sample[xs].to_numpy(float),
            sample[models.RESPONSE].to_numpy(float),
        )
        assert fit.n_obs == len(sample)
        assert fit.df_resid == dof
        np.testing.assert_allclose(fit.estimate, coef, rtol=1e-6)
        np.testing.assert_allclose(fit.std_error, se, rtol=1e-6)
    residuals = models.model_residuals(pnl)
    sums = residuals.groupBy("model", "statefip").agg(F.sum("residual").alias("s"))
    assert sums.agg(F.max(F.abs("s"))).first()[0] < 1e-6
    sums = residuals.groupBy("model", "year").agg(F.sum("residual").alias("s"))
    assert sums.agg(F.max(F.abs("s"))).first()[0] < 1e-6


def test_linear_trend_and_band(spark):
    pts = [(float(x), 3.0 - 0.5 * x + (0.3 if x % 2 else -0.2)) for x in range(10)]
    pts.append((None, 1.0))  # incomplete pair, left out
    df = spark.createDataFrame(pts, "x double, y double")
    line = linear_trend(df, "x", "y").first()
    xs = np.array([p[0] for p in pts[:-1]])
    ys = np.array([p[1] for p in pts[:-1]])
    slope, intercept = np.polyfit(xs, ys, 1)
    assert line["n"] == 10
    assert line["slope"] == pytest.approx(slope)
    assert line["intercept"] == pytest.approx(intercept)
    band = sorted(trend_band(spark, df, "x", "y").collect(), key=lambda r: r["point"])
    assert len(band) == 80
    n, xbar = 10, xs.mean()
    sxx = np.sum((xs - xbar) ** 2)
    s = math.sqrt(np.sum((ys - (intercept + slope * xs)) ** 2) / (n - 2))
    q = t_quantile(0.975, n - 2)
    assert q == pytest.approx(2.306004, abs=1e-6)
    for r in (band[0], band[37], band[79]):
        x = xs.min() + r["point"] * (xs.max() - xs.min()) / 79
        half = q * s * math.sqrt(1 / n + (x - xbar) ** 2 / sxx)
        assert r["x"] == pytest.approx(x)
        assert r["lower"] == pytest.approx(intercept + slope * x - half)
        assert r["upper"] == pytest.approx(intercept + slope * x + half)


def test_degenerate_trend_inputs(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    row = linear_trend(one, "x", "y").first()
    assert row["n"] == 1 and row["slope"] is None and row["intercept"] is None
    flat = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    assert linear_trend(flat, "x", "y").first()["slope"] is None
    assert trend_band(spark, flat, "x", "y").count() == 0


def test_distribution_tables():
    # Published two-sided 5% critical values of Student's t.
    for df, q in [(1, 12.706205), (5, 2.570582), (10, 2.228139), (30, 2.042272)]:
        assert t_quantile(0.975, df) == pytest.approx(q, abs=1e-6)
    assert t_two_sided_p(2.228139, 10) == pytest.approx(0.05, abs=1e-6)
    # Published upper 5% points of F.
    for d1, d2, f in [(1, 10, 4.964603), (3, 20, 3.098391), (5, 30, 2.533555)]:
        assert f_upper_tail(f, d1, d2) == pytest.approx(0.05, abs=1e-6)


def test_clustered_errors_match_numpy(spark):
    rng = np.random.default_rng(5)
    rows = []
    for u in range(12):
        shock = rng.normal()
        for t in range(6):
            if rng.random() < 0.15:
                continue
            x1, x2 = rng.normal() + shock, rng.normal()
            y = 0.8 * x1 - 0.3 * x2 + u + 0.2 * t + shock * rng.normal()
            rows.append((u, t, x1, x2, y))
    df = spark.createDataFrame(rows, "u int, t int, x1 double, x2 double, y double")
    fit = fixed_effects(df, "y", ["x1", "x2"], "u", "t")
    robust = fit.clustered_errors("u")
    units = np.array([r[0] for r in rows])
    times = np.array([r[1] for r in rows])
    X = np.array([[r[2], r[3]] for r in rows])
    y = np.array([r[4] for r in rows])
    D = np.column_stack(
        [(units == lv).astype(float) for lv in sorted(set(units))]
        + [(times == lv).astype(float) for lv in sorted(set(times))[1:]]
    )
    Xt = X - D @ np.linalg.lstsq(D, X, rcond=None)[0]
    yt = y - D @ np.linalg.lstsq(D, y, rcond=None)[0]
    beta = np.linalg.solve(Xt.T @ Xt, Xt.T @ yt)
    e = yt - Xt @ beta
    bread = np.linalg.inv(Xt.T @ Xt)
    meat = np.zeros((2, 2))
    groups = sorted(set(units))
    for g in groups:
        s_g = Xt[units == g].T @ e[units == g]
        meat += np.outer(s_g, s_g)
    n, k, G = len(y), 2, len(groups)
    cov = G / (G - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    assert robust["n_clusters"] == G
    np.testing.assert_allclose(robust["std_error"], np.sqrt(np.diag(cov)), rtol=1e-7)


def test_models_fitted_together_match_separate_fits(spark):
    from panelcraft.operators.regression import clustered_errors_many, fixed_effects_many, residuals_many

    rng = np.random.default_rng(11)
    rows = []
    for u in range(10):
        for t in range(7):
            x1, x2, x3 = rng.normal(), rng.normal(), rng.normal()
            y = 0.5 * x1 - 1.2 * x2 + 0.3 * x3 + u * 0.4 + t * 0.2 + rng.normal()
            # NULLs in different regressors give the models different samples;
            # x3 is missing for every unit in period 6.
            rows.append((
                u, t, None if (u + t) % 5 == 0 else x1, None if (u * t) % 7 == 3 else x2,
                None if t == 6 else x3, y,
            ))
    df = spark.createDataFrame(rows, "u int, t int, x1 double, x2 double, x3 double, y double")
    specs = {"a": ["x1"], "b": ["x1", "x2"], "c": ["x2", "x3"]}
    together = fixed_effects_many(df, "y", specs, "u", "t")
    for name, xs in specs.items():
        alone = fixed_effects(df, "y", xs, "u", "t")
        both = together[name]
        assert (both.n_obs, both.df_resid, both.n_units, both.n_periods) == (
            alone.n_obs, alone.df_resid, alone.n_units, alone.n_periods
        )
        np.testing.assert_allclose(both.estimate, alone.estimate, rtol=1e-9)
        np.testing.assert_allclose(both.std_error, alone.std_error, rtol=1e-9)
        assert both.rss == pytest.approx(alone.rss, rel=1e-9)
    robust = clustered_errors_many(together, "u")
    for name, xs in specs.items():
        single = fixed_effects(df, "y", xs, "u", "t").clustered_errors("u")
        np.testing.assert_allclose(robust[name]["std_error"], single["std_error"], rtol=1e-8)
        assert robust[name]["n_clusters"] == single["n_clusters"]
    resid = {(r["model"], r["u"], r["t"]): r["residual"] for r in residuals_many(together).collect()}
    for name, xs in specs.items():
        single = fixed_effects(df, "y", xs, "u", "t").residuals().collect()
        assert len(single) == sum(1 for k in resid if k[0] == name)
        for r in single:
            assert resid[(name, r["u"], r["t"])] == pytest.approx(r["residual"], abs=1e-9)


def test_weighted_fit_matches_scaled_least_squares(spark):
    rng = np.random.default_rng(23)
    rows = []
    for u in range(9):
        for t in range(6):
            if rng.random() < 0.15:
                continue
            x1, x2 = rng.normal(), rng.normal() + 0.2 * u
            y = 0.9 * x1 - 0.4 * x2 + u * 0.5 + t * 0.3 + rng.normal()
            rows.append((u, t, x1, x2, y, float(rng.integers(1, 60))))
    rows.append((9, 0, 1.0, 1.0, 5.0, 0.0))  # zero weight: left out
    rows.append((9, 1, 1.0, 1.0, 5.0, None))  # no weight: left out
    df = spark.createDataFrame(rows, "u int, t int, x1 double, x2 double, y double, w double")
    fit = fixed_effects(df, "y", ["x1", "x2"], "u", "t", weight="w")
    kept = rows[:-2]
    units = np.array([r[0] for r in kept])
    times = np.array([r[1] for r in kept])
    X = np.array([[r[2], r[3]] for r in kept])
    y = np.array([r[4] for r in kept])
    root = np.sqrt(np.array([r[5] for r in kept]))
    D = np.column_stack(
        [(units == lv).astype(float) for lv in sorted(set(units))]
        + [(times == lv).astype(float) for lv in sorted(set(times))[1:]]
    )
    Z = np.column_stack([X, D]) * root[:, None]
    coef, *_ = np.linalg.lstsq(Z, y * root, rcond=None)
    resid = y - np.column_stack([X, D]) @ coef
    dof = len(y) - np.linalg.matrix_rank(Z)
    sigma2 = np.sum(root**2 * resid**2) / dof
    cov = sigma2 * np.linalg.inv(Z.T @ Z)
    eff, *_ = np.linalg.lstsq(D * root[:, None], y * root, rcond=None)
    tss = np.sum(root**2 * (y - D @ eff) ** 2)
    assert fit.n_obs == len(kept) and fit.df_resid == dof
    np.testing.assert_allclose(fit.estimate, coef[:2], rtol=1e-8)
    np.testing.assert_allclose(fit.std_error, np.sqrt(np.diag(cov)[:2]), rtol=1e-8)
    assert fit.rss == pytest.approx(float(np.sum(root**2 * resid**2)), rel=1e-8)
    assert fit.tss == pytest.approx(float(tss), rel=1e-8)
    got = {(r["u"], r["t"]): r["residual"] for r in fit.residuals().collect()}
    assert len(got) == len(kept)
    for r, e in zip(kept, resid):
        assert got[(r[0], r[1])] == pytest.approx(e, abs=1e-8)
    # Cluster-robust errors of the weighted fit: scores are w * x~ * e~.
    W = root**2
    Xt = X - D @ np.linalg.lstsq(D * root[:, None], X * root[:, None], rcond=None)[0]
    bread = np.linalg.inv((Xt * W[:, None]).T @ Xt)
    meat = np.zeros((2, 2))
    for g in sorted(set(units)):
        m = units == g
        s_g = (Xt[m] * W[m, None]).T @ resid[m]
        meat += np.outer(s_g, s_g)
    n, k, G = len(y), 2, len(set(units))
    want = G / (G - 1) * (n - 1) / (n - k) * bread @ meat @ bread
    robust = fit.clustered_errors("u")
    np.testing.assert_allclose(robust["std_error"], np.sqrt(np.diag(want)), rtol=1e-7)


def test_grouped_trend(spark):
    from panelcraft.operators.regression import grouped_trend

    rows = [("a", float(x), 1.0 + 0.5 * x + (0.2 if x % 2 else -0.1)) for x in range(6)]
    rows += [("b", 1.0, 2.0), ("b", 2.0, 3.0)]  # two points: no standard error
    rows += [("c", 3.0, 1.0), ("c", 3.0, 2.0), ("c", None, 5.0)]  # no spread in x
    rows += [(None, 1.0, 1.0), (None, 2.0, 3.0), (None, 4.0, 4.0)]  # NULL group is a group
    df = spark.createDataFrame(rows, "g string, x double, y double")
    got = {r["g"]: r for r in grouped_trend(df, ["g"], "x", "y").collect()}
    xa = np.arange(6.0)
    ya = np.array([r[2] for r in rows[:6]])
    slope, intercept = np.polyfit(xa, ya, 1)
    resid = ya - (intercept + slope * xa)
    se = math.sqrt(resid @ resid / 4 / np.sum((xa - xa.mean()) ** 2))
    assert got["a"]["n"] == 6 and got["a"]["slope"] == pytest.approx(slope)
    assert got["a"]["slope_std_error"] == pytest.approx(se)
    assert (got["a"]["first_x"], got["a"]["last_x"]) == (0.0, 5.0)
    assert got["b"]["slope"] == pytest.approx(1.0) and got["b"]["slope_std_error"] is None
    assert got["c"]["n"] == 2 and got["c"]["slope"] is None
    assert got[None]["n"] == 3 and got[None]["slope"] is not None


def test_grouped_trend_band(spark):
    from panelcraft.operators.regression import grouped_trend_band

    rows = [("a", float(x), 2.0 - 0.3 * x + (0.25 if x % 3 else -0.4)) for x in range(7)]
    rows += [("b", 1.0, 1.0), ("b", 3.0, 2.0)]  # two points: line, no band
    rows += [("c", 2.0, 1.0), ("c", 2.0, 4.0), ("c", 2.0, None)]  # no spread in x
    df = spark.createDataFrame(rows, "g string, x double, y double")
    out = grouped_trend_band(df, ["g"], "x", "y").collect()
    assert len(out) == 11  # every row with both x and y
    got = {(r["g"], r["x"]): r for r in out}
    xa = np.arange(7.0)
    ya = np.array([r[2] for r in rows[:7]])
    slope, intercept = np.polyfit(xa, ya, 1)
    s = math.sqrt(np.sum((ya - intercept - slope * xa) ** 2) / 5)
    q = t_quantile(0.975, 5)
    for xv in (0.0, 3.0, 6.0):
        half = q * s * math.sqrt(1 / 7 + (xv - xa.mean()) ** 2 / np.sum((xa - xa.mean()) ** 2))
        r = got[("a", xv)]
        assert r["fit"] == pytest.approx(intercept + slope * xv)
        assert r["lower"] == pytest.approx(intercept + slope * xv - half)
        assert r["upper"] == pytest.approx(intercept + slope * xv + half)
    assert got[("b", 3.0)]["fit"] == pytest.approx(2.0) and got[("b", 3.0)]["lower"] is None
    assert got[("c", 2.0)]["fit"] is None


def test_prediction_band_is_wider_by_one_observation(spark):
    from panelcraft.operators.regression import grouped_trend_band

    rows = [("a", float(x), 1.0 + 0.4 * x + (0.3 if x % 2 else -0.3)) for x in range(6)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    mean = {r["x"]: r for r in grouped_trend_band(df, ["g"], "x", "y").collect()}
    new = {r["x"]: r for r in grouped_trend_band(df, ["g"], "x", "y", prediction=True).collect()}
    xa = np.arange(6.0)
    ya = np.array([r[2] for r in rows])
    slope, intercept = np.polyfit(xa, ya, 1)
    s = math.sqrt(np.sum((ya - intercept - slope * xa) ** 2) / 4)
    q = t_quantile(0.975, 4)
    for xv in (0.0, 2.0, 5.0):
        extra = (xv - xa.mean()) ** 2 / np.sum((xa - xa.mean()) ** 2)
        assert new[xv]["upper"] - new[xv]["fit"] == pytest.approx(q * s * math.sqrt(1 + 1 / 6 + extra))
        assert mean[xv]["upper"] - mean[xv]["fit"] == pytest.approx(q * s * math.sqrt(1 / 6 + extra))


def test_leave_out_band_flags_a_planted_outlier(spark):
    from panelcraft.operators.regression import grouped_trend_band

    noise = [0.1, -0.1, 0.05, -0.05, 0.1, -0.1]
    rows = [("clean", x, 2.0 * x + e) for x, e in enumerate(noise)]
    rows += [("odd", x, 2.0 * x + e + (3.0 if x == 2 else 0.0)) for x, e in enumerate(noise)]
    df = spark.createDataFrame(rows, "g string, x int, y double")
    out = grouped_trend_band(df, ["g"], "x", "y", leave_out=True).collect()
    assert [(r["g"], r["x"]) for r in out if not r["lower"] <= r["y"] <= r["upper"]] == [("odd", 2)]
    x, y = np.array([0, 1, 3, 4, 5]), np.array([r[2] for r in rows[6:] if r[1] != 2])
    slope, start = np.polyfit(x, y, 1)
    assert next(r for r in out if r["g"] == "odd" and r["x"] == 2)["fit"] == pytest.approx(start + 2 * slope)
