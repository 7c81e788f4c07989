"""The panel and the national figures are planned as single scans with
partial aggregation: no join, no Python function, filters and column
selection reaching the Parquet scan."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcraft.operators import versions
from panelcraft.operators.versions import latest_by_key
from panelcraft.plans import coverage, panel, publication, quality, states
from panelcraft.sources.microdata import cast_by_name
from panelcraft.sources.tables import read_persons
from panelcraft.streaming import ingest
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_panel_is_one_scan_without_join(spark):
    plan = _plan(panel.state_year_panel(read_persons(spark, data_dir("sf0.01"))))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "partial_count" in plan
    assert "source_file" not in plan.split("FileScan parquet")[1].split("\n")[0]


def test_year_filter_reaches_scan(spark):
    plan = _plan(states.state_coverage_change(read_persons(spark, data_dir("sf0.01"))))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [In(year, [2008,2018])]" in scan


def test_cell_table_reads_only_needed_columns(spark):
    cells = coverage.coverage_cells(read_persons(spark, data_dir("sf0.01")))
    scan = [line for line in _plan(cells).splitlines() if "FileScan parquet" in line][0]
    for column in ("rec_id", "source_file", "inctot", "perwt"):
        assert column not in scan


def test_whole_rows_are_not_sorted_before_the_shuffle(spark):
    persons = read_persons(spark, data_dir("sf0.01"))
    latest = _plan(latest_by_key(persons, "rec_id", quality.VERSION_ORDER))
    assert "Exchange" in latest and "Sort" not in latest.split("Exchange")[-1]


def test_a_batch_of_the_stream_is_not_sorted_before_the_shuffle(spark, tmp_path):
    plan = _plan(ingest.new_rows(read_persons(spark, data_dir("sf0.01")), str(tmp_path / "none"), 0))
    assert "Exchange" in plan and "Sort" not in plan.split("Exchange")[-1]


def test_running_counts_keep_only_the_columns_they_need(spark, tmp_path, monkeypatch):
    seen, find = [], ingest.new_rows
    monkeypatch.setattr(ingest, "new_rows", lambda batch, *given: seen.append(batch.columns) or find(batch, *given))
    ingest._count_new_rows(str(tmp_path / "counts"))(read_persons(spark, data_dir("sf0.001")), 0)
    assert seen == [["rec_id", "release_id", "year", "hcovany"]]


def test_texts_of_an_extract_are_parsed_once(spark):
    texts = spark.createDataFrame([("7", "2009-09-24 13:52:37"), ("x", "")], "n string, at string").repartition(1)
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("at", T.TimestampType())])
    read = cast_by_name(texts, schema, unreadable="unreadable")
    assert read._jdf.queryExecution().optimizedPlan().toString().count("as timestamp") == 1
    assert [r["unreadable"] for r in read.orderBy("n").collect()] == ["n=x", None]


def test_large_tables_are_sorted_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(versions, "ROWS_PER_TASK", 100, raising=False)
    rows = spark.range(3000).selectExpr("id % 2900 AS rec_id", "id AS release_id", "'text' AS source_file")
    latest = latest_by_key(rows, "rec_id", ["release_id"])
    assert latest.count() == 2900 and latest.rdd.getNumPartitions() == 30
    distinct = versions.distinct_rows(rows, ["rec_id"])
    assert distinct.count() == 2900 and distinct.rdd.getNumPartitions() == 30


def test_published_records_are_sorted_in_more_tasks(spark, tmp_path, monkeypatch):
    tasks, latest = [], publication.latest_by_key

    def counted(*given):
        found = latest(*given)
        tasks.append(found.rdd.getNumPartitions())
        return found

    monkeypatch.setattr(versions, "ROWS_PER_TASK", 10, raising=False)
    monkeypatch.setattr(publication, "latest_by_key", counted)
    persons = read_persons(spark, data_dir("sf0.001")).where("release_id IS NOT NULL").limit(300)
    releases = persons.groupBy("release_id").agg(F.min("year").alias("year"), F.count("*").alias("declared_rows"))
    publication.publish_checked_deliveries(spark, persons, releases, str(tmp_path))
    assert tasks[0] > 4
