"""Jobs over report requests: option checks, spelling suggestions and serving reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import availability as avail
from ..operators import requests as request_ops
from ..operators import runs as run_ops
from ..sources.sinks import cut_lineage, fresh_path, write_table, write_text_reports
from ..sources.tables import WINDOW_REQUESTS, probe_log, read_table, report_requests
from .sql import RUNS_CTE, with_ctes


def validate_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each request's options checked as the command line would, with a reason when it cannot run."""
    return request_ops.check_requests(report_requests(spark, base_dir), probe_log(spark, base_dir))


VALIDATE_REQUESTS_SQL = """
WITH known AS (SELECT DISTINCT target FROM probe_log),
r AS (
  SELECT request_id, target, coalesce(min_fails, 3)::BIGINT AS min_fails_used,
    CASE WHEN coarse IS NULL THEN 'list' WHEN coarse IN ('hour', 'day') THEN coarse END AS mode,
    target IN (SELECT target FROM known) AS logged
  FROM report_requests
)
SELECT request_id, target, min_fails_used, mode,
  CASE WHEN min_fails_used < 1 THEN 'min_fails' WHEN mode IS NULL THEN 'granularity'
       WHEN NOT logged THEN 'no_log' END AS reason,
  NOT (min_fails_used < 1 OR mode IS NULL OR NOT logged) AS is_valid
FROM r"""


def request_target_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Requests for an unlogged spelling of a logged target, with the suggested target."""
    return request_ops.target_suggestions(report_requests(spark, base_dir), probe_log(spark, base_dir))


def _logs_asked_for(log: DataFrame, requests: DataFrame) -> DataFrame:
    """The log lines of targets that a request names."""
    return log.join(requests.select("target").distinct(), "target", "left_semi")


def serve_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report lines of every valid request, each with its own target and threshold.

    Options are checked before any log is read, and only logs are read that a request with right
    options names. Rejected requests are recorded with their reason, and each served request's
    report is written as its own text output.
    """
    folder = fresh_path(spark, "serve_report_requests")
    options = write_table(request_ops.check_options(report_requests(spark, base_dir)), "options", f"{folder}/options")
    log = _logs_asked_for(probe_log(spark, base_dir), options.where("reason IS NULL"))
    runs, counts = run_ops.runs_and_line_counts(log)
    checked = write_table(request_ops.check_targets(options, counts), "checked", f"{folder}/checked")
    checked.where(~checked["is_valid"]).write.parquet(f"{folder}/rejected")
    served = cut_lineage(request_ops.serve_requests(checked, runs, avail.counts_to_totals(counts)))
    write_text_reports(served, "request_id", f"{folder}/reports")
    return served


def outage_report_by_request_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages that started inside each request's time window, detected over the target's whole log.

    Thresholds and bounds are checked before any log is read.
    """
    folder = fresh_path(spark, "outage_report_by_request_window")
    requests = read_table(spark, base_dir, WINDOW_REQUESTS)
    checked = write_table(request_ops.check_windows(requests), "checked", f"{folder}/checked")
    runs, counts = run_ops.runs_and_line_counts(_logs_asked_for(probe_log(spark, base_dir), checked.where("is_valid")))
    return request_ops.serve_windows(checked, runs, counts)


WINDOW_REPORTS_SQL = with_ctes(RUNS_CTE) + r""",
asked AS (
  SELECT request_id, target, coalesce(min_fails, 3) AS least, from_ts, to_ts,
    coalesce(min_fails, 3) >= 1 AND target IN (SELECT target FROM probe_log)
    AND coalesce(regexp_full_match(from_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'), true)
    AND coalesce(regexp_full_match(to_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?'), true) AS valid
  FROM window_requests
),
kept AS (
  SELECT request_id, run_id, start_ts || ' -> ' || coalesce(end_ts || ' (', '(still down, ') || fails || ' packets lost)' AS text
  FROM asked JOIN runs USING (target)
  WHERE valid AND fails >= least AND start_ts >= coalesce(from_ts, '') AND (to_ts IS NULL OR start_ts < to_ts)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY run_id)::BIGINT AS line_no, 'reported' AS status, text FROM kept
UNION ALL
SELECT request_id, 0, CASE WHEN valid THEN 'empty' ELSE 'rejected' END, NULL
FROM asked WHERE request_id NOT IN (SELECT request_id FROM kept)"""
