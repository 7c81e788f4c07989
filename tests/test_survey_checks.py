"""Household models, the step at 65, response weights and large panels against direct computations."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from panelcraft.operators import absorption
from panelcraft.operators.absorption import linked_sets
from panelcraft.operators.regression import clustered_errors_many, fixed_effects
from panelcraft.plans import age_step, households, publication, response
from panelcraft.plans.quality import latest_by_key, VERSION_ORDER
from panelcraft.sources.store import read_published
from panelcraft.sources.tables import PERSON_COLUMNS, PERSONS_SCHEMA, read_persons
from tests.conftest import odd_dir


@pytest.fixture(scope="module")
def persons(spark):
    return read_persons(spark, odd_dir()).cache()


@pytest.fixture(scope="module")
def current(persons):
    return latest_by_key(persons, "rec_id", VERSION_ORDER).toPandas()


def _dummies(values) -> np.ndarray:
    return pd.get_dummies(pd.Series(list(values))).to_numpy(float)


def _clustered(x: np.ndarray, y: np.ndarray, cluster) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.linalg.inv(x.T @ x)
    slopes = inverse @ x.T @ y
    scores = pd.DataFrame(x * (y - x @ slopes)[:, None]).groupby(np.asarray(cluster)).sum().to_numpy()
    return slopes, np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))


def test_within_household_coverage_equals_dummy_variables(spark, persons, current):
    used = ["statefip", "age", "sex", "marst", "educ", "inctot"]
    df = current[current.hcovany.isin([1, 2])].dropna(subset=used)
    # Few enough households for a column each; every member of them is kept.
    df = df[(df.serial % 40 == 0) & (df.age < 30)]
    house = df.year.astype(str) + ":" + df.serial.astype(str)
    traits = np.column_stack([df.sex == 1, df.marst < 3, df.educ == 10, df.inctot < 20000]).astype(float)
    effects = np.hstack([_dummies(house), _dummies(df.statefip.astype(str) + ":" + df.age.astype(str))])
    both = np.column_stack([traits, np.where(df.hcovany == 2, 100.0, 0.0)])
    left = both - effects @ np.linalg.lstsq(effects, both, rcond=None)[0]
    shown = [j for j in range(4) if np.linalg.norm(left[:, j]) > 1e-6]
    slopes, errors = _clustered(left[:, shown], left[:, 4], house)
    rows = persons.where("serial % 40 = 0 AND age < 30")
    found = households.within_household_coverage(rows).collect()
    assert [r["term"] for r in found] == ["male", "married", "college", "low_income"]
    assert {r["n"] for r in found} == {len(df)} and shown
    for j, r in enumerate(found):
        if j in shown:
            assert r["estimate"] == pytest.approx(slopes[shown.index(j)], rel=1e-7, abs=1e-7)
            assert r["std_error"] == pytest.approx(errors[shown.index(j)], rel=1e-7, abs=1e-7)
        else:
            assert r["estimate"] is None and r["std_error"] is None
    empty = households.within_household_coverage(persons.where("false")).collect()
    assert [(r["n"], r["estimate"]) for r in empty] == [(0, None)] * 4


def test_medicare_age_step_equals_least_squares(persons, current):
    found = {(r["year"], r["outcome"]): r for r in age_step.medicare_age_step(persons).collect()}
    df = current[current.age.between(55, 74)]
    expected = 0
    for outcome in age_step.OUTCOMES:
        for year, g in df[df[outcome].isin([1, 2])].groupby("year"):
            expected += 1
            x, old = g.age.to_numpy(float) - 65, (g.age >= 65).to_numpy(float)
            slopes, errors = _clustered(
                np.column_stack([np.ones(len(g)), old, x, old * x]), np.where(g[outcome] == 2, 100.0, 0.0), g.serial
            )
            r = found[year, outcome]
            assert r["n"] == len(g)
            assert r["pct_pt_step"] == pytest.approx(slopes[1], rel=1e-8, abs=1e-8)
            assert r["std_error"] == pytest.approx(errors[1], rel=1e-8, abs=1e-8)
    assert len(found) == expected > 20
    # One age on a side gives no line.
    one_age = age_step.medicare_age_step(persons.where("age < 65 OR age = 70")).collect()
    assert one_age and all(r["pct_pt_step"] is None and r["std_error"] is None for r in one_age)
    assert age_step.medicare_age_step(persons.where("false")).count() == 0


def test_response_weights_meet_every_total(persons, current):
    found = response.response_weights(persons.unionByName(persons)).toPandas()
    df = current[current.perwt > 0].copy()
    df["answered"] = df.hcovany.isin([1, 2])
    df["state"] = df.statefip.fillna(-1)
    band = np.select([df.age.isna(), df.age < 19, df.age < 26, df.age < 65], [-1, 0, 1, 2], 3)
    df["sex_age"] = df.sex.fillna(-1).astype(str) + ":" + band.astype(str)
    df["white"] = np.select([df.race.isna(), df.race == 1], [-1, 1], 0)
    kept = np.ones(len(df), bool)
    for c in ("state", "sex_age", "white"):
        kept &= df.groupby(["year", c]).answered.transform("any").to_numpy()
    df = df[kept]
    assert sorted(found.rec_id) == sorted(df.rec_id[df.answered])
    weighted = df.merge(found[["rec_id", "weight"]], on="rec_id", how="left")
    solved = weighted[weighted.year.isin(found.year[found.weight.notna()])]
    assert solved.year.nunique() > 5 and (found.weight.dropna() > 0).all()
    for c in ("state", "sex_age", "white"):
        sums = solved.groupby(["year", c])[["perwt", "weight"]].sum()
        assert np.allclose(sums.perwt, sums.weight, rtol=1e-9)


def _person(**changed):
    base = dict.fromkeys(PERSON_COLUMNS) | {"release_id": 1, "year": 2010, "serial": 1, "pernum": 1, "perwt": 1.0}
    base |= {"statefip": 1, "sex": 1, "age": 30, "race": 1, "hcovany": 2} | changed
    return tuple(base[f.name] for f in PERSONS_SCHEMA)


def test_response_weights_without_a_solution_or_without_gaps(spark):
    # In 2010 the people of state 2 are all non-white and unheard of but for one white person.
    people = [
        _person(rec_id=1, statefip=1, race=1),
        _person(rec_id=2, statefip=2, race=2),
        _person(rec_id=3, statefip=2, race=1, hcovany=None, perwt=5.0),
        _person(rec_id=4, year=2011, perwt=2.5),
        _person(rec_id=5, year=2011, perwt=4.0, statefip=None, race=None),
        _person(rec_id=6, year=2011, statefip=9, hcovany=None),
    ]
    table = spark.createDataFrame(people, PERSONS_SCHEMA)
    found = {r["rec_id"]: r["weight"] for r in response.response_weights(table).collect()}
    assert found == {1: None, 2: None, 4: pytest.approx(2.5), 5: pytest.approx(4.0)}
    assert response.response_weights(table.where("false")).count() == 0


def _panel(spark, units: int, periods: int, rows: int, seed: int):
    rng = np.random.default_rng(seed)
    keys = np.unique(rng.integers(0, units * periods, rows))
    df = pd.DataFrame({"u": keys // periods, "t": keys % periods})
    df["a"] = rng.normal(size=len(df)) + df.u % 7
    df["b"] = rng.normal(size=len(df)) * 1000 + df.t
    df["w"] = rng.uniform(0.5, 2, len(df))
    df["y"] = 2 * df.a - 0.01 * df.b + df.u % 5 + df.t % 3 + rng.normal(size=len(df))
    return spark.createDataFrame(df)


@pytest.mark.parametrize("weight", [None, "w"])
def test_iterative_fit_equals_the_direct_one(spark, weight):
    panel = _panel(spark, 30, 12, 200, 1)
    # Two levels that no other row links to the rest.
    panel = panel.unionByName(panel.limit(4).selectExpr("u % 2 + 900 u", "a", "b", "w", "y", "CAST(100 + row_number() OVER (ORDER BY u, t) AS LONG) t"))
    direct = fixed_effects(panel, "y", ["a", "b"], "u", "t", weight=weight)
    iterative = fixed_effects(panel, "y", ["a", "b"], "u", "t", max_dummy_levels=5, weight=weight)
    for name in ("estimate", "std_error", "p_value"):
        assert getattr(iterative, name) == pytest.approx(getattr(direct, name), rel=1e-7)
    for name in ("n_obs", "n_units", "n_periods", "df_resid", "effects_rank"):
        assert getattr(iterative, name) == getattr(direct, name)
    errors = clustered_errors_many({"direct": direct, "iterative": iterative})
    assert errors["iterative"]["std_error"] == pytest.approx(errors["direct"]["std_error"], rel=1e-6)
    left = [{(r["u"], r["t"]): r["residual"] for r in fit.residuals().collect()} for fit in (direct, iterative)]
    assert left[1] == pytest.approx(left[0], abs=1e-6)


def test_panel_with_five_thousand_levels_on_both_sides(spark):
    fit = fixed_effects(_panel(spark, 5000, 5000, 60_000, 2), "y", ["a", "b"], "u", "t")
    assert min(fit.n_units, fit.n_periods) > 4900
    assert fit.estimate == pytest.approx([2, -0.01], abs=0.02)


def test_repeated_key_in_a_large_panel_is_an_error(spark):
    panel = _panel(spark, 30, 12, 200, 1)
    with pytest.raises(ValueError, match="repeated"):
        fixed_effects(panel.unionByName(panel.limit(1)), "y", ["a"], "u", "t", max_dummy_levels=5)


def test_linked_sets_of_a_long_chain(spark):
    chain = [(i, i) for i in range(60)] + [(i, i + 1) for i in range(60)] + [(100, 200), (101, 201), (101, 202)]
    assert linked_sets(spark.createDataFrame(chain, "g long, l long"), "g", "l") == 3


def test_held_delivery_is_published_once_it_passes(spark, tmp_path):
    def loaded(day):
        return datetime.datetime(2011, 1, day)

    people = [
        _person(rec_id=1, release_id=1, loaded_at=loaded(1)),
        _person(rec_id=2, release_id=1, loaded_at=loaded(1)),
        # A correction that came with a row less than declared.
        _person(rec_id=1, release_id=2, loaded_at=loaded(2), hcovany=1),
        # Both a wrong year and an invalid age.
        _person(rec_id=3, release_id=3, year=2011, age=-1, loaded_at=loaded(1)),
        _person(rec_id=4, release_id=4, loaded_at=loaded(1)),
    ]
    persons = spark.createDataFrame(people, PERSONS_SCHEMA)

    def run(declared):
        releases = spark.createDataFrame(
            [(1, 2010, None), (2, 2010, declared), (3, 2010, 1), (5, 2010, None)],
            "release_id long, year int, declared_rows long",
        )
        rows = publication.publish_checked_deliveries(spark, persons, releases, str(tmp_path)).collect()
        return {r["release_id"]: (r["status"], r["reasons"], r["n_rows"], r["n_current"]) for r in rows}

    def stored(name):
        return read_published(spark, str(tmp_path / publication.FOLDER), name).collect()

    first = run(2)
    assert first == {
        1: ("published", [], 2, 2),
        2: ("held", ["row count"], 1, 0),
        3: ("held", ["wrong year", "invalid row"], 1, 0),
        4: ("held", ["unknown release"], 1, 0),
        5: ("published", [], 0, 0),
    }
    # The older version stands while its correction is held.
    assert {r["rec_id"]: r["hcovany"] for r in stored("current")} == {1: 2, 2: 2}
    assert {r["release_id"]: r["reasons"] for r in stored("held")} == {k: first[k][1] for k in (2, 3, 4)}
    assert run(2) == first
    later = run(1)
    assert later[1] == ("published", [], 2, 1) and later[2] == ("published", [], 1, 1)
    assert {r["rec_id"]: r["hcovany"] for r in stored("current")} == {1: 1, 2: 2}


def test_many_small_groups_are_summed_once(spark, monkeypatch):
    rng = np.random.default_rng(5)
    group = np.repeat(np.arange(2000), 2)
    level = np.where(np.arange(4000) % 2 == 0, rng.integers(0, 6, 4000), rng.integers(5, 12, 4000))
    frame = pd.DataFrame({"g": group, "l": level, "x": rng.normal(size=4000) + level})
    rows, passes, whole = spark.createDataFrame(frame), [], absorption._sums_by_level
    monkeypatch.setattr(absorption, "_sums_by_level", lambda *given: passes.append(1) or whole(*given))
    left = absorption.two_key_effects(rows, ["x"], "g", "l").residuals(rows, ["x"]).toPandas()
    # The solver's steps no longer pass over the groups.
    assert len(passes) == 1
    dummies = np.hstack([pd.get_dummies(frame[c]).to_numpy(float) for c in ("g", "l")])
    want = frame["x"] - dummies @ np.linalg.lstsq(dummies, frame["x"], rcond=None)[0]
    assert np.allclose(np.sort(left["x"]), np.sort(want), atol=1e-6)
