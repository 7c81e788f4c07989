"""Findings without a group of households equal those of the remaining rows."""

from __future__ import annotations

import numpy as np
import pytest

from panelcraft.plans import models, sampling_error, states
from panelcraft.plans.panel import state_year_panel
from panelcraft.session import cut_lineage
from panelcraft.sources.tables import read_persons
from tests.conftest import data_dir


def test_replicates_and_errors(spark):
    persons = read_persons(spark, data_dir("sf0.01")).cache()
    found: dict = {}
    for r in sampling_error.replicate_findings(persons).collect():
        found.setdefault((r["result"], r["term"]), {})[r["replicate"]] = r["estimate"]
    assert len(found) == 28 and {len(v) for v in found.values()} == {51}
    for replicate in (sampling_error.WHOLE, 7):
        rows = persons.where(f"serial % 50 != {replicate}")
        slope = states.state_convergence(states.state_coverage_change(rows)).first()["slope"]
        assert found["convergence", "slope"][replicate] == pytest.approx(slope, rel=1e-9)
        for label, fit in models.fit_all(cut_lineage(state_year_panel(rows))).items():
            for term, estimate in zip(fit.xs, fit.estimate):
                assert found[label, term][replicate] == pytest.approx(estimate, rel=1e-7)
    for r in sampling_error.study_sampling_error(persons).collect():
        values = dict(found[r["result"], r["term"]])
        whole, parts = values.pop(-1), np.array(list(values.values()))
        assert r["estimate"] == pytest.approx(whole)
        assert r["corrected_estimate"] == pytest.approx(50 * whole - 49 * parts.mean(), rel=1e-7)
        assert r["std_error"] == pytest.approx(np.sqrt(49 / 50 * ((parts - parts.mean()) ** 2).sum()), rel=1e-7)


def test_findings_without_enough_rows_are_null(spark):
    persons = read_persons(spark, data_dir("sf0.001"))
    for few in (persons.where("false"), persons.where("statefip = 6 AND year < 2010")):
        rows = sampling_error.study_sampling_error(few).collect()
        assert len(rows) == 28
        assert all(r["estimate"] is None and r["std_error"] is None for r in rows)
