"""Laws of the jobs that store tables and of the streams: results do not
depend on delivery order or grouping, re-applying a delivery or rerunning a
job changes nothing, and a restarted stream neither loses nor repeats rows."""

from __future__ import annotations

import datetime
import gzip
import os

import pytest
from pyspark.sql import functions as F

from panelcraft.plans import coverage, jobs, panel, quality
from panelcraft.sources import extract
from panelcraft.sources.tables import PERSON_COLUMNS, read_persons, read_releases
from panelcraft.streaming import ingest as streams
from tests.conftest import assert_same_rows, data_dir, duck, odd_dir


@pytest.fixture(scope="module")
def persons(spark):
    return read_persons(spark, odd_dir()).cache()


@pytest.fixture(scope="module")
def deliveries(spark, persons):
    """The odd-rows persons split into four deliveries of whole releases."""
    ids = sorted(r[0] for r in persons.select("release_id").distinct().collect())
    groups = [ids[i::4] for i in range(4)]
    return [persons.where(F.col("release_id").isin(g)) for g in groups]


def rows_of(df, columns):
    return df.select(*columns).collect()


def test_current_records_upsert_laws(spark, persons, deliveries, tmp_path):
    expected = rows_of(quality.current_person_records(persons), PERSON_COLUMNS)
    forward = str(tmp_path / "forward")
    for d in deliveries:
        jobs.upsert_current_records(spark, d, forward)
    backward = str(tmp_path / "backward")
    for d in reversed(deliveries):
        jobs.upsert_current_records(spark, d, backward)
    again = jobs.upsert_current_records(spark, deliveries[1], backward)
    for table in (jobs.read_stored(spark, forward, PERSON_COLUMNS), again):
        assert_same_rows(rows_of(table, PERSON_COLUMNS), expected, PERSON_COLUMNS)


def _person(rec_id, release_id, year, age, loaded_day):
    # Made-up person rows for the test; only the key and version columns matter.
    return (
        rec_id, release_id, year, rec_id, 1, 6, 1.0, 1, age, 1, 1, 6, 1000, 2, 1, 1,
        f"file_{release_id}.csv", datetime.datetime(2020, 1, loaded_day),
    )


def _files_under(folder):
    found = {}
    for root, _, names in os.walk(folder):
        for name in names:
            if name.endswith(".parquet"):
                path = os.path.join(root, name)
                found[path] = os.stat(path).st_mtime_ns
    return found


def test_correction_rewrites_only_its_year(spark, tmp_path):
    from panelcraft.sources.tables import PERSONS_SCHEMA

    main = [_person(i, 1 if i <= 40 else 2, 2008 if i <= 40 else 2009, 30, 1) for i in range(1, 81)]
    path = str(tmp_path / "current")
    jobs.upsert_current_records(spark, spark.createDataFrame(main, PERSONS_SCHEMA), path)
    year_2008 = {p: t for p, t in _files_under(path).items() if "home_year=2008" in p}
    assert year_2008
    # A correction of three 2009 records; one of them also moves to 2008.
    fixes = [_person(41, 3, 2009, 31, 2), _person(55, 3, 2009, 32, 2), _person(60, 3, 2008, 33, 2)]
    table = jobs.upsert_current_records(spark, spark.createDataFrame(fixes, PERSONS_SCHEMA), path)
    after = _files_under(path)
    for p, t in year_2008.items():
        assert after.get(p) == t, "a 2008 partition was rewritten"
    rows = {r["rec_id"]: r for r in table.collect()}
    assert len(rows) == 80 and table.count() == 80
    assert (rows[41]["age"], rows[55]["age"], rows[60]["age"]) == (31, 32, 33)
    assert rows[60]["year"] == 2008 and rows[60]["release_id"] == 3
    assert rows[1]["age"] == 30 and rows[1]["release_id"] == 1


def test_incremental_panel_matches_full_build(spark, persons, deliveries, tmp_path):
    expected = rows_of(panel.state_year_panel(persons), panel.PANEL_COLUMNS)
    first = str(tmp_path / "a")
    for d in deliveries:
        result = jobs.refresh_panel(spark, d, first)
    assert_same_rows(rows_of(result, panel.PANEL_COLUMNS), expected, panel.PANEL_COLUMNS)
    second = str(tmp_path / "b")
    for d in [deliveries[2], deliveries[0] .unionByName(deliveries[3]), deliveries[1]]:
        result = jobs.refresh_panel(spark, d, second)
    result = jobs.refresh_panel(spark, deliveries[0], second)
    assert_same_rows(rows_of(result, panel.PANEL_COLUMNS), expected, panel.PANEL_COLUMNS)


def test_figures_job_rerun_replaces(spark, persons, tmp_path):
    folder = str(tmp_path / "figures")
    once = sorted(tuple(r) for r in jobs.coverage_figures_job(spark, persons, folder).collect())
    twice = sorted(tuple(r) for r in jobs.coverage_figures_job(spark, persons, folder).collect())
    assert once == twice and len(once) == 14
    cells = coverage.coverage_cells(persons)
    stored = spark.read.parquet(os.path.join(folder, "coverage_change"))
    direct = coverage.coverage_change(cells)
    assert_same_rows(stored.collect(), direct.select(*stored.columns).collect(), stored.columns)


def test_ingest_quarantines_first_failed_check(spark, tmp_path):
    base = read_persons(spark, data_dir("sf0.001")).limit(50)
    # Made-up invalid rows: each breaks one or more checks on purpose.
    broken = [
        base.limit(1).withColumn("year", F.lit(2020)),
        base.limit(1).withColumn("year", F.lit(None).cast("int")),
        base.limit(1).withColumn("age", F.lit(-1)).withColumn("hcovany", F.lit(7)),
        base.limit(1).withColumn("hinscaid", F.lit(0)),
        base.limit(1).withColumn("hinscare", F.lit(3)),
    ]
    extract_rows = base
    for b in broken:
        extract_rows = extract_rows.unionByName(b)
    folder = str(tmp_path / "ingest")
    stored = extract.ingest_person_extract(spark, extract_rows, folder)
    quarantine = extract.read_quarantine(spark, folder)
    assert stored.count() == 50
    assert stored.columns == PERSON_COLUMNS
    assert sorted(r[0] for r in quarantine.select("failed_check").collect()) == sorted(
        ["year_out_of_range", "year_out_of_range", "negative_age", "hinscaid_code",
         "hinscare_code"]
    )
    again = extract.ingest_person_extract(spark, extract_rows, folder)
    assert again.count() == 50


def test_ingest_reads_csv_by_name(spark, tmp_path):
    from panelcraft.sources.microdata import read_microdata_files
    from panelcraft.sources.tables import PERSONS_SCHEMA

    rows = read_persons(spark, data_dir("sf0.001")).limit(20).toPandas()
    paths = []
    for i, cols in enumerate([PERSON_COLUMNS, list(reversed(PERSON_COLUMNS))]):
        part = rows.iloc[i * 10:(i + 1) * 10][cols]
        path = tmp_path / f"part{i}.csv"
        part.to_csv(path, index=False, na_rep="NA")
        paths.append(str(path))
    read = read_microdata_files(spark, paths, PERSONS_SCHEMA)
    assert read.count() == 20
    got = sorted(read.select("rec_id", "release_id", "age").collect())
    want = sorted(
        read_persons(spark, data_dir("sf0.001")).limit(20).select("rec_id", "release_id", "age").collect()
    )
    assert got == want


def test_streams_survive_restart(spark, persons, deliveries, tmp_path):
    source = tmp_path / "arriving"
    source.mkdir()
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "ckpt")
    counts, counts_ckpt = str(tmp_path / "counts"), str(tmp_path / "counts_ckpt")
    staging = tmp_path / "staging"

    def deliver(df, name):
        # Written elsewhere, then moved in whole, so the stream never sees a
        # half-written file.
        df.coalesce(1).write.parquet(str(staging / name))
        part = next(p for p in os.listdir(staging / name) if p.endswith(".parquet"))
        os.rename(staging / name / part, source / f"{name}.parquet")

    for i, d in enumerate(deliveries):
        # Each delivery arrives as its own file; the first arrives twice.
        deliver(d, f"delivery{i}")
        if i == 0:
            deliver(d, "delivery0_again")
        streams.start_person_ingest(spark, str(source), table, checkpoint).awaitTermination()
        streams.start_coverage_counts(spark, str(source), counts, counts_ckpt).awaitTermination()
    stored = spark.read.parquet(table)
    expected = quality.distinct_person_rows(persons)
    assert_same_rows(
        rows_of(stored, PERSON_COLUMNS), rows_of(expected, PERSON_COLUMNS), PERSON_COLUMNS
    )
    con = duck(odd_dir())
    from panelcraft.plans.quality_sql import COVERAGE_COUNTS_STREAM

    assert_same_rows(
        spark.read.parquet(counts).select("year", "hcovany", "n").collect(),
        con.sql(COVERAGE_COUNTS_STREAM).fetchall(),
        ["year", "hcovany", "n"],
    )


def test_replayed_stream_batch_repeats_nothing(spark, persons, deliveries, tmp_path):
    table = str(tmp_path / "replayed")
    write = streams._append_new_rows(table)
    first = deliveries[0].unionByName(deliveries[0].limit(5))  # repeats inside a batch
    write(first, 0)
    write(first, 0)  # batch 0 replayed after a restart
    write(deliveries[0].unionByName(deliveries[1]), 1)  # batch 1 re-delivers batch 0's rows
    stored = streams.read_person_table(spark, table)
    expected = quality.distinct_person_rows(deliveries[0].unionByName(deliveries[1]))
    assert_same_rows(
        rows_of(stored, PERSON_COLUMNS), rows_of(expected, PERSON_COLUMNS), PERSON_COLUMNS
    )
    assert stored.schema == expected.select(*PERSON_COLUMNS).schema


def test_releases_of_a_batch_are_listed_without_dropping_its_repeats(spark, tmp_path, monkeypatch):
    # Made-up rows: repeats, an identity stored before, and NULL identities, which are never taken for stored.
    schema = "rec_id long, release_id long"
    table = str(tmp_path / "identities")
    stored = spark.createDataFrame([(1, 7, 0), (2, 8, 0), (None, 7, 0), (3, None, 0)], f"{schema}, batch_id long")
    stored.write.partitionBy("release_id", "batch_id").parquet(table)
    batch = spark.createDataFrame([(1, 7), (4, 7), (4, 7), (None, 7), (None, 7), (3, None), (3, None), (2, 9)], schema)
    found = streams.new_rows(batch, table, 1).collect()
    assert sorted(map(tuple, found), key=str) == [(2, 9), (3, None), (4, 7), (None, 7)]
    assert streams.new_rows(batch.limit(0), table, 1).collect() == []

    def never_run(rows, identity):
        return rows.withColumn("release_id", F.raise_error(F.lit("repeats were sought")).cast("long"))

    monkeypatch.setattr(streams, "distinct_rows", never_run)
    assert streams.new_rows(batch, table, 1).columns == ["rec_id", "release_id"]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_split_of_the_rows_adds_up(spark, persons, tmp_path, seed):
    expected = rows_of(panel.state_year_panel(persons), panel.PANEL_COLUMNS)
    # Rows are dealt at random, so releases, records and copies come apart.
    place = F.floor(F.rand(seed) * 3)
    dealt = persons.coalesce(1).withColumn("place", place).checkpoint()
    parts = [dealt.where(F.col("place") == i).drop("place") for i in range(3)]
    for i in [2, 0, 2, 1, 0]:
        result = jobs.refresh_panel(spark, parts[i], str(tmp_path))
    assert_same_rows(rows_of(result, panel.PANEL_COLUMNS), expected, panel.PANEL_COLUMNS)
    # All at once after it came in parts.
    again = jobs.refresh_panel(spark, persons, str(tmp_path))
    assert_same_rows(rows_of(again, panel.PANEL_COLUMNS), expected, panel.PANEL_COLUMNS)
    nothing = jobs.refresh_panel(spark, persons.limit(0), str(tmp_path))
    assert nothing.count() == len(expected)
    assert jobs.refresh_panel(spark, persons.limit(0), str(tmp_path / "new")).count() == 0


def test_refresh_after_a_stop_between_ledger_and_panel(spark, persons, deliveries, tmp_path, monkeypatch):
    whole = jobs.overwrite_partitions

    def stopped(df, path, keys):
        if keys == ["statefip"]:
            raise InterruptedError("stopped")
        whole(df, path, keys)

    rest = persons.join(deliveries[0].select("release_id").distinct(), "release_id", "left_anti").select(*PERSON_COLUMNS)
    jobs.refresh_panel(spark, deliveries[0], str(tmp_path))
    monkeypatch.setattr(jobs, "overwrite_partitions", stopped)
    with pytest.raises(InterruptedError):
        jobs.refresh_panel(spark, rest, str(tmp_path))
    monkeypatch.undo()
    result = jobs.refresh_panel(spark, rest, str(tmp_path))
    expected = rows_of(panel.state_year_panel(persons), panel.PANEL_COLUMNS)
    assert_same_rows(rows_of(result, panel.PANEL_COLUMNS), expected, panel.PANEL_COLUMNS)


def test_write_stopped_before_its_commit_is_no_table(spark, persons, tmp_path):
    from panelcraft.sources.store import table_exists

    staging = tmp_path / "records" / ".spark-staging-1" / "home_year=2010"
    staging.mkdir(parents=True)
    (staging / "part-00000.parquet").write_bytes(b"unfinished")
    assert not table_exists(spark, str(tmp_path / "records"))
    some = persons.limit(20)
    done = jobs.upsert_current_records(spark, some, str(tmp_path / "records"))
    assert done.count() == some.select("rec_id").distinct().count()
    assert table_exists(spark, str(tmp_path / "records"))


def test_file_without_the_expected_header_raises(spark, tmp_path):
    from panelcraft.sources.microdata import group_files_by_header

    (tmp_path / "a.csv").write_text("b,extra,a\n1,2,3\n")
    (tmp_path / "b.csv").write_text("a,c\n1,2\n")
    good = group_files_by_header(spark, [str(tmp_path / "a.csv")], ["a", "b"])
    assert list(good) == [("b", "extra", "a")]
    with pytest.raises(ValueError, match="b.csv"):
        group_files_by_header(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")], ["a", "b"])


def test_headers_are_found_without_a_pass_over_the_files(spark, tmp_path):
    from panelcraft.sources.microdata import group_files_by_header

    (tmp_path / "first part.csv").write_text("\n  \nb,a\n1,2\n")
    # Made up for the test: two files joined end to end, so that a second header stands among the rows.
    (tmp_path / "joined.csv").write_text("a,b\n1,2\nb,a\n3,4\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"\xef\xbb\xbfa,b\r\n5,6\r\n"))
    spark.sparkContext.setJobGroup("headers", "header lines")
    try:
        groups = group_files_by_header(spark, [str(tmp_path)], ["a", "b"])
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    names = {header: [os.path.basename(file) for file in files] for header, files in groups.items()}
    assert names == {("b", "a"): ["first part.csv"], ("a", "b"): ["joined.csv", "packed.csv.gz"]}
    assert spark.read.option("header", True).csv(groups["b", "a"]).collect() == [("1", "2")]
