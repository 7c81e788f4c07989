"""The study report, tables published together, and extract files with a header."""

from __future__ import annotations

import duckdb
import pytest

from panelcraft.plans import models, panel, report
from panelcraft.plans.coverage_sql import COVERAGE_SQL
from panelcraft.plans.states_sql import STATES_SQL
from panelcraft.sources import extract, store
from panelcraft.sources.tables import PERSON_COLUMNS, read_persons
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir

# Figure, result, series, x and y of the plotted points.
POINTS = [
    (1, "sample_size_by_year", "NULL", "year", "n"),
    (2, "coverage_change", "NULL", "year", "CASE WHEN hcovany = 'with insurance' THEN pct_of_total END"),
    (3, "coverage_counts", "hcovany", "year", "n"),
    *[(4, "coverage_composition", f"'{c}'", "year", c) for c in ("pct_medicaid_hcovany", "pct_medicare_hcovany", "pct_other_hcovany")],
    (5, "senior_coverage", "NULL", "year", "pct_over_65"),
    (6, "age_cutoff_mix", "insurance_type", "flag_col", "n"),
    *[(7, "uninsured_by_age", f"'{y}'", "age", f"sum_no_care_{y}") for y in (2008, 2018)],
    (8, "coverage_white", "NULL", "year", "frac_covered"),
    (9, "coverage_nonwhite", "NULL", "year", "frac_covered"),
    *[(10 + i, "state_map_values", "NULL", "fips", c) for i, c in enumerate(("pct_start", "pct_end", "pct_diff"))],
    (13, "state_map_values", "fips", "pct_start", "pct_diff"),
    (14, "other_coverage_counts", "NULL", "year", "CASE WHEN healthcare_other = 1 THEN n_other END"),
]


def direct_points(folder: str) -> list[tuple]:
    """The points from reference SQL over checked, current records."""
    clean = duck(folder).sql(
        """SELECT * FROM persons WHERE year BETWEEN 2008 AND 2018 AND coalesce(age, 0) >= 0
             AND coalesce(hcovany, 1) IN (1, 2) AND coalesce(hinscaid, 1) IN (1, 2) AND coalesce(hinscare, 1) IN (1, 2)
           QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY loaded_at DESC, release_id DESC) = 1"""
    ).to_arrow_table()
    con = duckdb.connect()
    con.register("persons", clean)
    sql = COVERAGE_SQL | STATES_SQL
    parts = [
        f"SELECT {f} AS figure, ({s})::varchar AS series, ({x})::double AS x, ({y})::double AS y FROM ({sql[name]})"
        for f, name, s, x, y in POINTS
    ]
    return con.sql(f"SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE x IS NOT NULL AND y IS NOT NULL").fetchall()


def test_study_report(spark, tmp_path, monkeypatch):
    persons, folder = read_persons(spark, data_dir("sf0.01")), str(tmp_path)
    first = report.study_report_job(spark, persons, folder)
    assert_same_rows(first.collect(), direct_points(data_dir("sf0.01")), first.columns)
    assert {r["figure"] for r in first.collect()} == set(range(1, 15))
    rows = {name: store.read_published(spark, f"{folder}/study", name).count() for name in ("state_year_panel", "regression_table")}
    assert min(rows.values()) > 0

    whole = store.write_table

    def stopped(df, path, partition_by=None):
        if path.endswith("regression_table"):
            raise InterruptedError("stopped")
        whole(df, path, partition_by)

    monkeypatch.setattr(store, "write_table", stopped)
    with pytest.raises(InterruptedError):
        report.study_report_job(spark, persons.where("pernum = 1"), folder)
    monkeypatch.undo()
    # Readers still find all tables of the first run.
    assert {name: store.read_published(spark, f"{folder}/study", name).count() for name in rows} == rows
    again = report.study_report_job(spark, persons.where("pernum = 1"), folder)
    assert 0 < again.count() < first.count()
    assert store.read_published(spark, f"{folder}/study", "state_year_panel").count() <= rows["state_year_panel"]


def test_regression_table_holds_the_separate_fits(spark):
    data = panel.state_year_panel(read_persons(spark, data_dir("sf0.01"))).cache()
    table = {(r["term"], r["statistic"]): r for r in models.regression_table(spark, data).collect()}
    names = list(models.MODEL_SPECS)
    seen = 0
    for i, name in enumerate(names, 1):
        fit = models.fit_model(data, name)
        for term in models.MODEL_SPECS["fe_full"]:
            for statistic in ("estimate", "std_error"):
                value = table[term, statistic][f"model_{i}"]
                if term in fit.xs:
                    assert value == pytest.approx(getattr(fit, statistic)[fit.xs.index(term)], rel=1e-6)
                    seen += 1
                else:
                    assert value is None
        for statistic, expected in fit.statistics_row().items():
            if (statistic, "value") in table:
                assert table[statistic, "value"][f"model_{i}"] == pytest.approx(expected, rel=1e-6)
    assert seen == 2 * sum(len(v) for v in models.MODEL_SPECS.values())


def test_extract_files_by_name_with_faulty_rows(spark, tmp_path):
    rows = read_persons(spark, odd_dir()).where("year IS NOT NULL AND statefip IS NOT NULL").limit(6).toPandas()
    text = rows.astype(object).where(rows.notna(), "NA").astype(str)
    # Made-up faults: a code that is no number, a year out of range, and an empty field.
    text.loc[0, "sex"], text.loc[1, "year"], text.loc[2, "race"] = "female", "1999", ""
    text.iloc[:3][PERSON_COLUMNS].to_csv(tmp_path / "a.csv", index=False)
    text.iloc[3:][PERSON_COLUMNS[::-1]].to_csv(tmp_path / "b.csv", index=False)
    read = extract.read_extract_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    stored = extract.ingest_person_extract(spark, read, str(tmp_path / "out"))
    assert stored.columns == PERSON_COLUMNS and stored.count() == 4
    assert stored.where("race IS NULL").count() >= 1
    failed = {r["failed_check"] for r in extract.read_quarantine(spark, str(tmp_path / "out")).collect()}
    assert failed == {"unreadable: sex=female", "year_out_of_range"}
    # An extract without any valid row.
    text["age"] = "-1"
    text[PERSON_COLUMNS].to_csv(tmp_path / "c.csv", index=False)
    none = extract.ingest_person_extract(spark, extract.read_extract_files(spark, [str(tmp_path / "c.csv")]), str(tmp_path / "out"))
    assert none.columns == PERSON_COLUMNS and none.count() == 0
    assert extract.read_quarantine(spark, str(tmp_path / "out")).count() == 6
