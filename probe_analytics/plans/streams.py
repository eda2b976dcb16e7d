"""Streaming jobs run to completion over the stored tables read as streams.

The stored table is read with the file stream source (one micro-batch per file, or as
limited by `max_files_per_trigger`), processed with `trigger(availableNow=True)` and
checkpointed under the shared folder, then the result view is returned as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.lines import probe_flags
from ..sources.ingest import LOG_SCHEMA
from ..sources.sinks import fresh_path
from ..sources.tables import PROBE_LOG, PROBE_OUTPUT, probe_log, table_path
from ..streaming import live as tables
from ..streaming import outages as live
from ..streaming import silence
from .sql import RUNS_CTE, with_ctes


# Upper bound on the input of one micro-batch (at least one file is always taken), so a
# large backlog is processed in bounded batches.
MAX_BYTES_PER_TRIGGER = 512 * 1024 * 1024


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: str, max_files_per_trigger: int | None = None):
    """A stored table read as a stream; the glob matches the table whether a file or a folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", str(MAX_BYTES_PER_TRIGGER))
    return reader.parquet(table_path(base_dir, name)[:-1] + "[t]")


def _flags(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    run = fresh_path(spark, name)
    lines = stream_table(spark, base_dir, PROBE_LOG, LOG_SCHEMA)
    live.keep_flags(lines, f"{run}/flags", f"{run}/checkpoint").awaitTermination()
    return live.stored_flags(spark, f"{run}/flags")


def _followed(spark: SparkSession, base_dir: str, name: str) -> str:
    """Read the log as a stream into live outage tables; returns their folder."""
    folder = fresh_path(spark, name)
    tables.follow_outages(stream_table(spark, base_dir, PROBE_LOG, LOG_SCHEMA), folder).awaitTermination()
    return folder


def stream_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages detected while the log is read as a stream, in whatever order and batches its lines come."""
    return tables.outages_now(spark, _followed(spark, base_dir, "stream_outages"))


def stream_outage_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts raised at the third lost probe in a row, once per outage."""
    return tables.alerts_now(spark, _followed(spark, base_dir, "stream_outage_alerts"))


def stream_open_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live view of targets that are down right now."""
    return tables.down_now(spark, _followed(spark, base_dir, "stream_open_outages"))


def stream_failure_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running counts of lost probes per target and failure phrase, to see one kind of failure turn into another."""
    folder = fresh_path(spark, "stream_failure_phrase_counts")
    tables.follow_phrases(stream_table(spark, base_dir, PROBE_LOG, LOG_SCHEMA), folder).awaitTermination()
    return tables.phrases_now(spark, folder)


def stream_availability_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running received and lost counts per target from the streaming log."""
    return live.totals_so_far(_flags(spark, base_dir, "stream_availability_totals"))


def stream_hourly_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live hourly outage buckets per target."""
    return tables.hourly_now(spark, _followed(spark, base_dir, "stream_hourly_periods")).select(
        "target", "period", "outages", "total_fails", "first_run_id", "availability_pct"
    )


def stream_coarse_report_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly summary report produced from the streaming log."""
    return live.hourly_report_so_far(_flags(spark, base_dir, "stream_coarse_report_hour"))


def stream_stamp_probe_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingest of raw monitor output into the log; returns every line it stamped."""
    run = fresh_path(spark, "stream_stamp_probe_output")
    raw = stream_table(spark, base_dir, PROBE_OUTPUT, live.RAW_OUTPUT_SCHEMA)
    query = live.ingest_stream(
        raw, [table_path(base_dir, PROBE_LOG)], f"{run}/log", f"{run}/echo", f"{run}/quarantine", f"{run}/checkpoint",
        stamped_to=f"{run}/stamped",
    )
    query.awaitTermination()
    return live.stamped_lines(spark, f"{run}/stamped")


def stream_refresh_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages of the stored log, kept current with raw monitor output read as a stream."""
    folder = fresh_path(spark, "stream_refresh_outages")
    tables.update_outages(probe_flags(probe_log(spark, base_dir)), folder, tables.HISTORY)
    raw = stream_table(spark, base_dir, PROBE_OUTPUT, live.RAW_OUTPUT_SCHEMA)
    tables.follow_outages(live.stamped_stream(raw), folder).awaitTermination()
    return tables.outages_now(spark, folder)


ALERTS_SQL = with_ctes(RUNS_CTE) + """,
counted AS (
  SELECT target, run_id, seq, effective_ts,
    row_number() OVER (PARTITION BY target, run_id ORDER BY seq) AS nth FROM filled WHERE is_failure
)
SELECT o.target, o.run_id, o.start_ts, c.seq AS alert_seq, c.effective_ts AS alert_ts
FROM outages o JOIN counted c ON c.target = o.target AND c.run_id = o.run_id AND c.nth = 3"""


def stream_silent_monitors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monitors that have stopped writing, from their raw output read as a stream."""
    folder = fresh_path(spark, "stream_silent_monitors")
    silence.expect_monitors(probe_log(spark, base_dir), folder)
    silence.follow_monitors(stream_table(spark, base_dir, PROBE_OUTPUT, live.RAW_OUTPUT_SCHEMA), folder).awaitTermination()
    return silence.silent_now(spark, folder)


SILENT_MONITORS_SQL = """
WITH heard AS (
  SELECT target, max(received_at) AS last_received FROM (
    SELECT target, received_at FROM probe_output UNION ALL SELECT target, NULL FROM probe_log
  ) GROUP BY target
),
timed AS (SELECT *, date_diff('microsecond', last_received, max(last_received) OVER ()) / 1e6 AS silent_seconds FROM heard)
SELECT target, last_received, silent_seconds FROM timed WHERE last_received IS NULL OR silent_seconds > 600"""
