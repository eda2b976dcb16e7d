"""Shared fixtures: one local Spark session and the folder of stored test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 table sets comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("probe_log", "probe_output", "outage_records", "report_requests", "window_requests")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("probe-analytics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="probe-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


def duck_rows(base_dir: str, sql: str):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, base_dir: str, sql: str):
    cols, expected = duck_rows(base_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    if got != want:
        got_set, want_set = set(got), set(want)
        extra = [r for r in got if r not in want_set][:5]
        missing = [r for r in want if r not in got_set][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)}; extra {extra}; missing {missing}")
