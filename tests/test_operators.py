"""General operators on small hand-built rows, including NULL keys, NULL
codes and name clashes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelcraft.functions import (
    classify,
    indicator,
    label_codes,
    percent,
    recode,
    share,
    strict_mean,
)
from panelcraft.operators.joins import attach_period_value, merge, natural_merge, sized_join
from panelcraft.operators.panel_checks import describe_panel, missing_periods, profile_columns
from panelcraft.operators.series import (
    group_lag,
    lag_observed,
    partition_total,
    percent_change,
    share_of_total,
    with_changes,
)
from panelcraft.operators.versions import latest_by_key, merge_latest, version_changes


def test_three_valued_flags(spark):
    df = spark.createDataFrame(
        [(2, 1, 1), (2, None, 1), (1, None, 1), (None, 1, 1), (2, 2, 1)],
        "a int, b int, c int",
    )
    pred = (F.col("a") == 2) & (F.col("b") == 1) & (F.col("c") == 1)
    got = [r[0] for r in df.select(indicator(pred)).collect()]
    assert got == [1, None, 0, None, 0]
    rec = [r[0] for r in df.select(recode(F.col("a"), 1, F.lit("x"), F.lit("y"))).collect()]
    assert rec == ["y", "y", "x", None, "y"]
    cls = classify(
        [(F.col("a") != 2, F.lit("no")), (F.col("b") == 2, F.lit("b2"))], F.lit("other")
    )
    assert [r[0] for r in df.select(cls).collect()] == ["other", None, "no", None, "b2"]
    lab = label_codes(F.col("a"), {1: "one", 2: "two"})
    assert [r[0] for r in df.select(lab).collect()] == ["two", "two", "one", None, "two"]


def test_shares_and_strict_mean(spark):
    df = spark.createDataFrame(
        [("g", 1, 10.0), ("g", 2, None), ("g", None, 5.0), ("h", 2, 3.0), ("h", 2, 4.0)],
        "k string, code int, v double",
    )
    out = {
        r["k"]: r
        for r in df.groupBy("k")
        .agg(
            share(F.col("code") == 1).alias("s1"),
            share(F.col("code") == 1, within=F.col("code").isNotNull()).alias("s1_known"),
            strict_mean("v").alias("m"),
            percent(F.count_if(F.col("code") == 2), F.count(F.lit(1))).alias("p2"),
        )
        .collect()
    }
    assert out["g"]["s1"] == pytest.approx(100 / 3)
    assert out["g"]["s1_known"] == pytest.approx(50.0)
    assert out["h"]["s1"] is None  # zero numerator: absent, not 0
    assert out["g"]["m"] is None and out["h"]["m"] == pytest.approx(3.5)
    assert out["h"]["p2"] == pytest.approx(100.0)


def test_lags_skip_absent_periods(spark):
    df = spark.createDataFrame(
        [(1, 2008, 10.0), (1, 2009, None), (1, 2011, 13.0), (None, 2008, 1.0), (None, 2010, 2.0)],
        "u int, t int, v double",
    )
    rows = {
        (r["u"], r["t"]): r
        for r in df.select(
            "u",
            "t",
            lag_observed("v", ["u"], "t").alias("obs"),
            group_lag("v", ["u"], "t").alias("plain"),
        ).collect()
    }
    assert rows[(1, 2011)]["obs"] == 10.0 and rows[(1, 2011)]["plain"] is None
    assert rows[(1, 2009)]["obs"] is None
    assert rows[(None, 2010)]["obs"] == 1.0  # a NULL unit is one unit
    changed = with_changes(df.where("v IS NOT NULL"), "v", ["u"], "t", percent=True)
    r = changed.where("u = 1 AND t = 2011").first()
    assert r["v_change"] == 3.0 and r["v_pct_change"] == pytest.approx(30.0)
    zero = spark.createDataFrame([(1, 1, 0.0), (1, 2, 5.0)], "u int, t int, v double")
    pc = zero.select(percent_change("v", group_lag("v", ["u"], "t")).alias("p")).collect()
    assert all(r["p"] is None for r in pc)


def test_totals_and_shares_of_total(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2)], "g string, n int")
    rows = df.select(
        "g", "n", partition_total("n", ["g"]).alias("t"), share_of_total("n", ["g"]).alias("s")
    ).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["g"], 0.0)
        by_group[r["g"]] += r["s"]
    assert all(v == pytest.approx(1.0) for v in by_group.values())
    assert sorted(r["t"] for r in rows) == [2, 4, 4]


def test_merge_matches_null_keys_and_suffixes_clashes(spark):
    left = spark.createDataFrame([(1, "a", 10), (None, "b", 20)], "k int, name string, v int")
    right = spark.createDataFrame([(None, "B", 2), (3, "C", 3)], "k int, name string, w int")
    inner = merge(left, right, ["k"]).collect()
    assert [tuple(r) for r in inner] == [(None, "b", 20, "B", 2)]
    assert merge(left, right, ["k"]).columns == ["k", "name_x", "v", "name_y", "w"]
    lj = sorted(merge(left, right, ["k"], how="left").collect(), key=lambda r: str(r["k"]))
    assert [r["w"] for r in lj] == [None, 2]
    nat = natural_merge(left.select("k", "v"), right.select("k", "w")).collect()
    assert [tuple(r) for r in nat] == [(None, 20, 2)]
    sj = sized_join(left, right.select("k", "w"), "k", "left", max_broadcast_rows=0)
    assert sj.count() == 2


def test_attach_period_value(spark):
    df = spark.createDataFrame(
        [(1, 2008, 5.0), (1, 2018, 7.0), (2, 2008, 1.0), (3, 2018, None)],
        "u int, t int, v double",
    )
    out = {
        (r["u"], r["t"]): r["end"]
        for r in attach_period_value(df, "u", "t", 2018, "v", "end").collect()
    }
    assert out == {(1, 2008): 7.0, (1, 2018): 7.0, (3, 2018): None}


def test_latest_version_laws(spark):
    rows = [
        (1, 5, "2020-01-01 00:00:00", "old"),
        (1, 6, "2021-01-01 00:00:00", "new"),
        (1, 7, "2021-01-01 00:00:00", "tie"),
        (2, 5, "2020-01-01 00:00:00", "only"),
    ]
    df = spark.createDataFrame(rows, "rec_id int, release_id int, at string, v string").select(
        "rec_id", "release_id", F.to_timestamp("at").alias("loaded_at"), "v"
    )
    order = ["loaded_at", "release_id"]
    got = {r["rec_id"]: r["v"] for r in latest_by_key(df, "rec_id", order).collect()}
    assert got == {1: "tie", 2: "only"}
    a, b = df.where("release_id <= 5"), df.where("release_id > 5")
    once = merge_latest(latest_by_key(a, "rec_id", order), b, "rec_id", order)
    twice = merge_latest(once, b, "rec_id", order)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    changes = version_changes(df, "rec_id", "release_id", order, ["v"], "loaded_at").collect()
    assert [(r["rec_id"], r["versions"], r["changed_columns"]) for r in changes] == [
        (1, 3, ["v"])
    ]


def test_panel_checks(spark):
    df = spark.createDataFrame(
        [(1, 1, 1.0), (1, 2, None), (2, 1, 3.0), (2, 2, 4.0), (None, 1, 5.0)],
        "u int, t int, x double",
    )
    r = describe_panel(df, "u", "t").first()
    assert (r["n_rows"], r["n_units"], r["n_periods"], r["n_duplicate_keys"], r["n_null_keys"]) == (
        5, 2, 2, 0, 1
    )
    assert r["balanced"] is True
    dup = describe_panel(df.unionByName(df.limit(1)), "u", "t").first()
    assert dup["n_duplicate_keys"] == 1 and dup["balanced"] is False
    p = {row["column_name"]: row for row in profile_columns(df, ["x"]).collect()}
    assert p["x"]["n_null"] == 1 and p["x"]["n_non_null"] == 4
    assert p["x"]["mean_value"] == pytest.approx(13 / 4)


def test_missing_periods(spark):
    rows = [
        ("a", 1, True), ("a", 2, True), ("a", 3, True),  # complete
        ("b", 1, True), ("b", 3, False),  # lacks 2, drops 3
        ("b", 3, None),  # a second row of the same cell, flag unknown
        (None, 2, True),  # NULL unit is a unit of its own
        ("c", 2, None),  # NULL flag counts as not kept
    ]
    df = spark.createDataFrame(rows, "u string, t int, ok boolean")
    got = sorted(
        (r["u"] or "", r["t"], r["reason"])
        for r in missing_periods(df, "u", "t", F.col("ok")).collect()
    )
    assert got == [
        ("", 1, "absent"), ("", 3, "absent"),
        ("b", 2, "absent"), ("b", 3, "dropped"),
        ("c", 1, "absent"), ("c", 2, "dropped"), ("c", 3, "absent"),
    ]
    with pytest.raises(ValueError):
        missing_periods(df, "u", "t", max_periods=2)
