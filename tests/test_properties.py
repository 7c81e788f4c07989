"""Properties that hold whatever the data: row order and partitioning do not
matter, doubling every row leaves shares and means unchanged, and unit or
period constants added to the response leave the slopes unchanged."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcraft.operators.regression import fixed_effects
from panelcraft.plans import coverage, panel
from panelcraft.sources.tables import read_persons
from tests.conftest import assert_same_rows, data_dir

SHARE_COLUMNS = [c for c in panel.PANEL_COLUMNS if c not in ("sample_size_n", "n_non_white")]


@pytest.fixture(scope="module")
def persons(spark):
    return read_persons(spark, data_dir("sf0.01")).cache()


def test_order_and_partitioning_do_not_matter(persons):
    base = panel.state_year_panel(persons).collect()
    shuffled = persons.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert_same_rows(panel.state_year_panel(shuffled).collect(), base, panel.PANEL_COLUMNS)


def test_doubling_rows_keeps_shares(persons):
    doubled = persons.unionByName(persons)
    base = panel.state_year_panel(persons).select(*SHARE_COLUMNS).collect()
    twice = panel.state_year_panel(doubled).select(*SHARE_COLUMNS).collect()
    assert_same_rows(twice, base, SHARE_COLUMNS)
    base_sizes = {(r[0], r[1]): r[2] for r in panel.state_year_panel(persons).select(
        "statefip", "year", "sample_size_n").collect()}
    for r in panel.state_year_panel(doubled).select("statefip", "year", "sample_size_n").collect():
        assert r[2] == 2 * base_sizes[(r[0], r[1])]
    cells1 = coverage.coverage_white(coverage.coverage_cells(persons)).select(
        "year", "frac_covered").collect()
    cells2 = coverage.coverage_white(coverage.coverage_cells(doubled)).select(
        "year", "frac_covered").collect()
    assert_same_rows(cells2, cells1, ["year", "frac_covered"])


def test_program_overlap_sums_to_100(persons):
    out = coverage.program_overlap_by_year(coverage.coverage_cells(persons))
    totals = out.groupBy("year").agg(F.sum("pct_of_insured").alias("t")).collect()
    assert all(r["t"] == pytest.approx(100.0) for r in totals)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    unit_shift=st.lists(st.floats(-50, 50), min_size=6, max_size=6),
    period_shift=st.lists(st.floats(-50, 50), min_size=5, max_size=5),
)
def test_effect_constants_leave_slopes(spark, unit_shift, period_shift):
    rng = np.random.default_rng(11)
    rows = []
    for u in range(6):
        for t in range(5):
            if (u + 2 * t) % 7 == 0:
                continue
            x = float(rng.normal())
            y = 1.7 * x + float(rng.normal())
            rows.append((u, t, x, y, y + unit_shift[u] + period_shift[t]))
    df = spark.createDataFrame(rows, "u int, t int, x double, y double, y_shift double")
    base = fixed_effects(df, "y", ["x"], "u", "t")
    shifted = fixed_effects(df, "y_shift", ["x"], "u", "t")
    assert shifted.estimate[0] == pytest.approx(base.estimate[0], rel=1e-7, abs=1e-9)
    assert shifted.std_error[0] == pytest.approx(base.std_error[0], rel=1e-6)
    assert shifted.rss == pytest.approx(base.rss, rel=1e-6, abs=1e-9)
