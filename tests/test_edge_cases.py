"""Hand-worked expectations on a fourteen-row extract with both spellings of
a missing value, empty categories, year gaps and boundary values.

The rows are made up for the test.  The file is written with its columns in
reverse order to check that columns are found by name.
"""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from panelcraft.plans import coverage, panel, states
from panelcraft.sources.microdata import read_microdata
from panelcraft.sources.tables import PERSONS_SCHEMA

HEADER = "year,statefip,perwt,sex,age,marst,race,educ,inctot,hcovany,hinscaid,hinscare"
ROWS = """2008,1,100,1,64,1,1,10,15000,2,2,1
2008,1,80,2,65,2,2,11,30000,2,2,2
2008,1,120,1,25,6,1,6,10000,1,1,1
2008,1,100,2,26,3,1,10,20000,2,1,1
2009,1,90,1,40,1,1,7,50000,2,1,1
2009,1,110,2,19,6,NA,6,,1,1,1
2010,1,70,1,30,6,2,6,5000,1,1,1
2018,1,100,2,65,1,2,10,40000,2,1,2
2018,1,60,1,22,6,2,7,8000,2,2,1
2008,2,50,1,10,6,1,1,9999999,2,1,1
2008,2,50,2,64,4,1,6,12000,1,1,1
2018,4,75,1,25,6,1,6,18000,1,2,1
2018,4,85,2,64,1,1,10,60000,2,NA,1
2018,4,95,1,65,5,3,6,9000,NA,1,2"""

COLUMNS = HEADER.split(",")
SCHEMA = T.StructType([f for f in PERSONS_SCHEMA.fields if f.name in COLUMNS])


@pytest.fixture(scope="module")
def persons(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("edge")
    lines = [",".join(reversed(COLUMNS))]
    lines += [",".join(reversed(r.split(","))) for r in ROWS.splitlines()]
    (folder / "extract.csv").write_text("\n".join(lines) + "\n")
    return read_microdata(spark, str(folder / "extract.csv"), SCHEMA).cache()


def test_columns_found_by_name(persons):
    first = persons.orderBy("year", "statefip", "age").first()
    assert first["year"] == 2008 and first["statefip"] == 1 and first["age"] == 25
    assert persons.where("race IS NULL").count() == 1
    assert persons.where("inctot IS NULL").count() == 1


def test_panel_values(persons):
    rows = {(r["statefip"], r["year"]): r for r in panel.state_year_panel(persons).collect()}
    assert (1, 2010) not in rows
    expect = {
        "pct_covered_any": [75, 50, 100, 50, 100 / 3],
        "lag_pct_covered_any": [None, 75, 50, None, None],
        "pct_non_white": [25, 50, None, 0, 100 / 3],
        "pct_medicaid_of_any": [200 / 3, None, 50, None, None],
        "lag_pct_medicaid_of_any": [None, None, 200 / 3, None, None],
        "lag_avg_inc": [None, 18750, 5000, None, None],
        "pct_inc_below_20k": [50, None, None, 100, None],
    }
    cells = [(1, 2008), (1, 2009), (1, 2018), (2, 2008), (4, 2018)]
    for column, values in expect.items():
        for cell, value in zip(cells, values):
            got = rows[cell][column]
            if value is None:
                assert got is None, (column, cell, got)
            else:
                assert got == pytest.approx(value), (column, cell, got)


def test_strict_mean_and_flag(persons):
    means = {
        (r["statefip"], r["year"]): r["avg_inc"] for r in panel.cell_counts(persons).collect()
    }
    assert means[(1, 2009)] is None
    flags = coverage.other_coverage_flag(persons)
    last_two = flags.where("statefip = 4 AND age IN (64, 65)").orderBy("age").collect()
    assert [r["healthcare_other"] for r in last_two] == [None, 0]


def test_national_figures(persons):
    cells = coverage.coverage_cells(persons)
    caid = {r["year"]: r["pct_medicaid_hcovany"] for r in coverage.medicaid_share(cells).collect()}
    assert caid[2008] == pytest.approx(0.5) and caid[2018] == pytest.approx(2 / 3)
    comp = coverage.coverage_composition(cells).collect()
    assert [(r["year"], r["pct_medicaid_hcovany"], r["pct_medicare_hcovany"],
             r["pct_other_hcovany"]) for r in comp] == [(2008, 0.5, 0.25, 0.5)]
    mix = sorted(
        (r["flag_col"], r["insurance_type"] or "", r["n"])
        for r in coverage.age_cutoff_mix(cells).collect()
    )
    assert mix == [
        ("64", "", 1), ("64", "Medicaid", 1), ("64", "Uninsured", 1),
        ("65", "", 1), ("65", "Medicaid", 1), ("65", "Medicare", 1),
    ]
    assert [tuple(r) for r in coverage.uninsured_by_age(cells).collect()] == [(25, 1, 1)]


def test_state_change(persons):
    rows = sorted(
        (r["fips"], r["year"], r["pct_diff"])
        for r in states.state_coverage_change(persons).collect()
    )
    assert rows == [(1, 2008, 25.0), (1, 2018, 25.0), (4, 2018, None)]
