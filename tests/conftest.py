"""Shared fixtures: one local Spark session, the test-data folder, and
comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import SparkSession

# Folder holding sf0.001, sf0.01 and sf0.1 (and the small odd-rows copy).
DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["persons", "extract_releases", "state_codes", "code_labels"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


def odd_dir() -> str:
    """The odd-rows copy sits beside the scale folders."""
    inside = os.path.join(DATA_ROOT, "odd")
    beside = os.path.join(os.path.dirname(DATA_ROOT.rstrip("/")), "odd")
    return inside if os.path.isdir(inside) else beside


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("panelcraft-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    session.conf.set("spark.panelcraft.outputDir", str(tmp_path_factory.mktemp("tables")))
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6)))
        elif isinstance(v, (int, bool)):
            out.append((1, float(v)))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(actual: list, expected: list, columns: list[str]) -> None:
    """Compare two row multisets, floats within a relative 1e-9."""
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=_key)
    e = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for name, x, y in zip(columns, ra, re_):
            assert _close(x, y), f"column {name}: {x!r} != {y!r}\n{ra}\n{re_}"
