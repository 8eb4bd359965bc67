"""Shared fixtures: one local Spark session, table folders, and a DuckDB runner
for reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES_ROOT = os.environ["TEST_DATA_DIR"]


def table_dir(scale: str) -> str:
    return os.path.join(TABLES_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="weft-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("weft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small():
    return table_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return table_dir("sf0.01")


@pytest.fixture(scope="session")
def large():
    return table_dir("sf0.1")


@pytest.fixture(scope="session")
def odd():
    return table_dir("odd")


def duck(sql: str, data_dir: str) -> list[tuple]:
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v, places):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], places: int = 9):
    """Order-insensitive equality with doubles compared to ``places`` decimals."""
    a = sorted((_norm(r, places) for r in actual), key=repr)
    e = sorted((_norm(r, places) for r in expected), key=repr)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"{x} != {y}"
