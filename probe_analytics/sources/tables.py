"""Readers for the stored tables of the probe log system.

Each table is a Parquet dataset under a base folder; column selection and filters on
the returned DataFrames reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PROBE_LOG = "probe_log"
PROBE_OUTPUT = "probe_output"
OUTAGE_RECORDS = "outage_records"
REPORT_REQUESTS = "report_requests"
WINDOW_REQUESTS = "window_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def probe_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stamped log lines: target, seq, line."""
    return read_table(spark, base_dir, PROBE_LOG)


def probe_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw monitor output not yet stamped: target, seq, received_at, message."""
    return read_table(spark, base_dir, PROBE_OUTPUT)


def outage_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived outage lists: record_id, target, start_ts, end_ts, fails."""
    return read_table(spark, base_dir, OUTAGE_RECORDS)


def report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests to report on a target: request_id, target, min_fails, coarse, requested_at."""
    return read_table(spark, base_dir, REPORT_REQUESTS)
