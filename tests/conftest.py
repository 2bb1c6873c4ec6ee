"""Shared fixtures: a local Spark session, the table folders and a DuckDB oracle."""

from __future__ import annotations

import contextlib
import io
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("tourist_accommodations", "tourist_age_sex", "tourist_revenue", "territory_islands")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("tourcube-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        # A running session does not take this setting, so a new one starts with it.
        session.stop()
        session = SparkSession.builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate()
    yield session


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def mid_folder() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_dir(), "odd")


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, list):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def assert_same_rows(spark_df, duck_sql: str, folder: str, columns: list[str] | None = None) -> None:
    """The Spark result equals the DuckDB statement's result as a multiset (doubles to 1e-6)."""
    if columns is not None:
        assert spark_df.columns == columns
    expected_rel = duck(folder).sql(duck_sql)
    names = expected_rel.columns
    assert sorted(spark_df.columns) == sorted(names), (spark_df.columns, names)
    got = rows_of(spark_df.select(*names))
    expected = Counter(tuple(_norm(v) for v in row) for row in expected_rel.fetchall())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
