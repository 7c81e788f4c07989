"""Models, donor search and tests on person rows against direct computations."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcraft.operators.donors import nearest_donors
from panelcraft.operators.joins import merge
from panelcraft.operators.logistic import ridge_logistic
from panelcraft.plans import completion, event_study, expected, households, quality
from panelcraft.sources.tables import PERSON_COLUMNS, PERSONS_SCHEMA, read_persons, read_state_codes
from tests.conftest import data_dir, odd_dir


@pytest.fixture(scope="module")
def persons(spark):
    return read_persons(spark, odd_dir()).cache()


def test_expected_coverage_equals_a_fit_on_rows(spark, persons, tmp_path):
    df = persons.toPandas()
    df = df[df.hcovany.isin([1, 2])].dropna(subset=["statefip", "sex", "race", "marst", "educ", "age", "inctot"])
    # A state that the early years lack has no effect of its own.
    df = df[(df.year > 2010) | (df.statefip != df.statefip.mode()[0])]
    traits = np.column_stack(
        [df.sex == 1, df.race == 1, df.marst < 3, df.educ == 10, df.age.between(19, 25), df.age >= 65, df.inctot < 20000]
    ).astype(float)
    early = (df.year <= 2010).to_numpy()
    levels = sorted(df.statefip[early].unique())
    x = np.column_stack([np.ones(len(df)), traits, *[(df.statefip == s).astype(float) for s in levels]])
    y, b = (df.hcovany == 2).astype(float).to_numpy(), np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x[early] @ b))
        hessian = (x[early] * (p * (1 - p))[:, None]).T @ x[early] + penalty
        b += np.linalg.solve(hessian, x[early].T @ (y[early] - p) - penalty @ b)
    chance = 1 / (1 + np.exp(-x @ b))

    kept = spark.createDataFrame([(int(i), int(r)) for i, r in zip(df.rec_id, df.release_id)], "rec_id long, release_id long")
    rows = persons.join(kept.distinct(), ["rec_id", "release_id"])
    found = expected.expected_coverage_after_2010(spark, rows, str(tmp_path)).collect()
    groups = df.assign(chance=chance, hit=y)[~early].groupby(["statefip", "year"])
    assert len(found) == len(groups) > 50
    for r in found:
        g = groups.get_group((r["statefip"], r["year"]))
        assert r["n"] == len(g)
        assert r["pct_actual"] == pytest.approx(100 * g.hit.mean())
        assert r["pct_expected"] == pytest.approx(100 * g.chance.mean(), abs=1e-7)
        assert r["pct_gap"] == pytest.approx(r["pct_actual"] - r["pct_expected"])
    stored = spark.read.parquet(str(tmp_path / expected.COEFFICIENTS))
    values = {(r["term"], r["statefip"]): r["coefficient"] for r in stored.collect()}
    assert len(values) == len(b) and values["intercept", None] == pytest.approx(b[0], abs=1e-7)
    insured_only = persons.where("hcovany = 2")
    assert expected.expected_coverage_after_2010(spark, insured_only, str(tmp_path)).count() == 0


def test_logistic_fit_of_a_rare_and_separated_level(spark):
    # One level has successes only, which the penalty keeps finite.
    counts = spark.createDataFrame([("a", 1, 1000, 1), ("a", 0, 9000, 0), ("b", 0, 5, 5)], "g string, x int, n long, hits long")
    fit = ridge_logistic(counts, ["x"], "g")
    chance = {(r["g"], r["x"]): r["chance"] for r in fit.with_chance(counts).collect()}
    # At the best intercept, predicted and observed successes are equal.
    assert sum(chance[r["g"], r["x"]] * r["n"] for r in counts.collect()) == pytest.approx(6)
    assert 0 < chance["a", 0] < chance["a", 1] < chance["b", 0] < 1


def test_event_study_equals_least_squares_with_dummies(persons):
    rows = persons.where("age BETWEEN 19 AND 34 AND hcovany IN (1, 2) AND statefip IS NOT NULL AND statefip < 13")
    # In 2012 no state has both groups; one state is missing from the base year.
    rows = rows.where("NOT (year = 2012 AND age < 26) AND NOT (year = 2010 AND statefip = 1)")
    df = rows.toPandas()
    years = sorted(set(df.year) - {2010, 2012})
    young = (df.age < 26).astype(float).to_numpy()
    x = np.column_stack([young, *[young * (df.year == t) for t in years]])
    y = 100.0 * (df.hcovany == 2).to_numpy()
    cells = df.groupby(["statefip", "year"]).ngroup().to_numpy()
    dummies = np.eye(cells.max() + 1)[cells]
    x, y = (v - dummies @ np.linalg.lstsq(dummies, v, rcond=None)[0] for v in (x, y))
    slopes = np.linalg.lstsq(x, y, rcond=None)[0]
    scores = x * (y - x @ slopes)[:, None]
    sums = np.array([scores[df.statefip == s].sum(axis=0) for s in df.statefip.unique()])
    inverse, g = np.linalg.inv(x.T @ x), df.statefip.nunique()
    errors = np.sqrt(np.diag(g / (g - 1) * inverse @ sums.T @ sums @ inverse))
    found = {r["year"]: r for r in event_study.young_adult_event_study(rows).collect()}
    assert sorted(found) == sorted(set(df.year) - {2010})
    for i, t in enumerate(years, 1):
        assert found[t]["n"] == (df.year == t).sum()
        assert found[t]["estimate"] == pytest.approx(slopes[i])
        assert found[t]["std_error"] == pytest.approx(errors[i])
    assert found[2012]["estimate"] is None and found[2012]["std_error"] is None
    alone = event_study.young_adult_event_study(rows.where("statefip = 6")).collect()
    assert any(r["estimate"] is not None for r in alone) and all(r["std_error"] is None for r in alone)
    without_base = event_study.young_adult_event_study(rows.where("year > 2010")).collect()
    assert all(r["estimate"] is None for r in without_base)


def test_completed_records_equal_a_direct_search(spark, persons):
    lookup = read_state_codes(spark, odd_dir())
    known = {r["statefip"] for r in lookup.collect()}
    # Further gaps, made for the test.
    some = F.pmod(F.xxhash64("rec_id"), F.lit(40))
    gaps = {"hcovany": some.isin(0, 1), "hinscaid": some.isin(1, 2), "inctot": some.isin(3), "statefip": some.isin(4, 5)}
    rows = persons.withColumns({c: F.when(~test, F.col(c)) for c, test in gaps.items()})
    records = [r.asDict() for r in quality.current_person_records(rows).orderBy("rec_id").collect()]
    five = ["hcovany", "hinscaid", "hinscare", "inctot", "perwt"]
    homes, groups = {}, {}
    for r in records:
        if r["statefip"] in known:
            homes.setdefault((r["year"], r["serial"]), set()).add(r["statefip"])
        if all(r[c] is not None for c in five):
            groups.setdefault((r["year"], r["age"]), []).append(r)
    want = {}
    for r in records:
        full, filled = dict(r), []
        home = homes.get((r["year"], r["serial"]), set())
        if r["statefip"] not in known and len(home) == 1:
            full["statefip"], filled = next(iter(home)), ["statefip"]
        missing = [c for c in five if r[c] is None]
        if missing:
            fits = [d for d in groups.get((r["year"], r["age"]), []) if all(r[c] in (None, d[c]) for c in five[:3])]
            below = [d for d in fits if d["rec_id"] < r["rec_id"]]
            donor = below[-1] if below else fits[0] if fits else None
            if donor:
                full.update({c: donor[c] for c in missing})
                filled = filled + missing
        want[r["rec_id"]] = (*[full[c] for c in PERSON_COLUMNS], filled)
    found = completion.completed_person_records(rows, lookup).collect()
    assert {r["rec_id"]: tuple(r) for r in found} == want and len(found) == len(want)
    assert sum(bool(v[-1]) for v in want.values()) > 100
    assert completion.completed_person_records(rows.limit(0), lookup).collect() == []


def test_only_households_with_an_unknown_state_are_brought_together(spark, monkeypatch):
    # Made-up members: NULL years and serials, a household in two states, one that is unknown
    # throughout, and a record that comes twice.
    rows = [
        (1, 2010, 1, None), (2, 2010, 1, 6), (3, 2010, 1, 6), (4, 2010, 2, 99), (5, 2010, 2, 6), (6, 2010, 2, 8),
        (7, 2010, 3, None), (8, None, 4, None), (9, None, 4, 6), (10, 2010, None, None), (11, 2010, None, 6),
        (12, 2011, 1, 99), (13, 2011, 1, 8), (12, 2011, 1, 99), (14, 2012, 5, 6), (15, 2012, 6, 6),
    ]
    records = spark.createDataFrame(rows, "rec_id long, year int, serial long, statefip int")
    lookup = spark.createDataFrame([(6,), (8,), (8,), (None,)], "statefip int")
    few = completion.household_states(records, lookup)
    assert "LeftSemi" in few._jdf.queryExecution().optimizedPlan().toString()
    monkeypatch.setattr(completion, "FEW_RECORDS", 0)
    many = completion.household_states(records, lookup)
    assert "LeftSemi" not in many._jdf.queryExecution().optimizedPlan().toString()
    for found in (few, many):
        assert sorted(map(tuple, found.collect())) == [(1, 6), (12, 8), (12, 8)]


def test_donors_beyond_the_range_of_ids(spark):
    donors = spark.createDataFrame([(5, None, 1), (23, None, 2), (71, None, 2), (98, 3, 1)], "id long, g int, c int")
    seekers = spark.createDataFrame([(1, None, None), (60, None, 1), (64, None, None), (99, None, 2), (50, 4, 1)], "id long, g int, c int")
    found = nearest_donors(seekers, donors, "id", ["g"], ["c"], [], range_ids=10).collect()
    assert {r["id"]: r["donor"]["id"] for r in found} == {1: 5, 60: 5, 64: 23, 99: 71}


def test_donors_carry_their_codes_once(spark):
    columns = "id long, g int, c int, d int, x long"
    donors = spark.createDataFrame([(1, 7, 1, 2, None), (4, 7, 2, 2, 40), (9, None, 1, 1, 90)], columns)
    seekers = spark.createDataFrame([(2, 7, None, 2, None), (3, 7, 2, None, 5), (8, None, None, None, None), (6, 8, 1, 1, None)], columns)
    found = nearest_donors(seekers, donors, "id", ["g"], ["c", "d"], ["x"])
    assert {r["id"]: r["donor"].asDict() for r in found.collect()} == {
        2: {"id": 1, "c": 1, "d": 2, "x": None}, 3: {"id": 4, "c": 2, "d": 2, "x": 40}, 8: {"id": 9, "c": 1, "d": 1, "x": 90},
    }
    # Rows that are searched have the codes as keys and not in the donor as well.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    searched = [line for line in plan.splitlines() if "AS donor#" in line and "AS block#" in line and "struct(" in line]
    assert searched and not any(re.search(r"struct\(id, id#\w+, c,", line) for line in searched)


def test_donors_of_a_large_group_are_found_in_one_pass(spark):
    ids = spark.range(60_000).select("id", F.lit(1).alias("g"), F.lit(2).alias("c"))
    donors, seekers = ids.where("id % 3 > 0"), ids.where("id % 3 = 0")
    found = nearest_donors(seekers, donors, "id", ["g"], ["c"], [])
    # A frame open to the end of its window would be read again for every row.
    assert "unboundedfollowing" not in found._jdf.queryExecution().toString().lower()
    far = F.col("donor.id") != F.when(F.col("id") == 0, 1).otherwise(F.col("id") - 1)
    assert found.count() == 20_000 and found.where(far).count() == 0


def test_state_change_significance_equals_a_direct_computation(spark):
    persons = read_persons(spark, data_dir("sf0.01"))
    # Two states are made equal to test ties; one state keeps a single household in 2018.
    twin = persons.where("statefip = 13").withColumn("statefip", F.lit(14))
    rows = persons.where("statefip <> 14").union(twin)
    alone = rows.where("statefip = 17 AND year = 2018 AND hcovany = 2").agg(F.min("serial")).first()[0]
    rows = rows.where(f"NOT (statefip = 17 AND year = 2018 AND serial <> {alone})")
    df = rows.where("year IN (2008, 2018)").toPandas()

    def variance(cell):
        hit = cell.hcovany == 2
        sums = hit.groupby(cell.serial).agg(["size", "sum"])
        h, n = len(sums), len(cell)
        return h / (h - 1) * ((sums["sum"] - sums["size"] * hit.mean()) ** 2).sum() / n**2 if h > 1 else math.nan

    found = {r["fips"]: r for r in households.state_change_significance(rows).collect()}
    ps = [r["p_value"] for r in found.values() if r["p_value"] is not None]
    assert len(ps) > 20 and found[17]["std_error"] is None and found[17]["p_adjusted"] is None
    for fips, r in found.items():
        state = df[df.statefip == fips] if fips is not None else df[df.statefip.isna()]
        error = 100 * math.sqrt(sum(variance(state[state.year == t]) for t in (2008, 2018)))
        if r["std_error"] is None:
            assert math.isnan(error)
            continue
        assert r["std_error"] == pytest.approx(error)
        if r["p_value"] is not None:
            assert r["p_value"] == pytest.approx(math.erfc(abs(r["pct_diff"] / error) / math.sqrt(2)), abs=1e-12)
            bound = min(q * len(ps) / sum(p <= q for p in ps) for q in ps if q >= r["p_value"])
            assert r["p_adjusted"] == pytest.approx(min(1, bound)) and r["p_adjusted"] >= r["p_value"]


def test_equal_household_shares_have_no_error(spark):
    # Made-up households of three with one insured member each.
    rows = [
        {"year": y, "statefip": 1, "serial": h, "hcovany": 2 if k == 0 else 1, "rec_id": h}
        for y in (2008, 2018) for h in range(7) for k in range(3)
    ]
    table = spark.createDataFrame([tuple(r.get(f.name) for f in PERSONS_SCHEMA) for r in rows], PERSONS_SCHEMA)
    row = households.state_change_significance(table).first()
    assert row["std_error"] == 0 and row["z"] is None and row["p_value"] is None


def test_merge_is_null_safe_and_adds_suffixes(spark):
    left = spark.createDataFrame([(None, 1), (2, 3)], "k int, v int")
    right = spark.createDataFrame([(None, 7)], "k int, v int")
    assert sorted(map(tuple, merge(left, right, ["k"], "left").collect()), key=str) == [(2, 3, None), (None, 1, 7)]
