"""Shared fixtures: one local Spark session, the test tables, DuckDB."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from blotter.tables import SCHEMAS, table_path


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="blotter-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("blotter-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", os.path.join(work, "checkpoints"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf_small(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid(test_data_root) -> str:
    return os.path.join(test_data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(test_data_root) -> str:
    return os.path.join(test_data_root, "odd")


def duck_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run DuckDB ``sql`` with every stored table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_matches_sql(df, sql: str, data_dir: str, ordered: bool = False):
    """The DataFrame holds the same rows as the DuckDB query (as a multiset,
    or in order when ``ordered``)."""
    got = [tuple(r) for r in df.collect()]
    want = duck_rows(sql, data_dir)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
    else:
        assert normalise(got) == normalise(want)
