"""Log-to-outage jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the Parquet tables, and returns the
result DataFrame without running it. The `*_SQL` constants state the same results in plain
SQL over the stored tables; the test suite compares the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import availability as avail
from ..operators import lines as lines_ops
from ..operators import periods as period_ops
from ..operators import reports as report_ops
from ..operators import runs as run_ops
from ..sources.logfiles import read_log_files, read_named_log_files
from ..sources.sinks import cut_lineage, fresh_path, write_table, write_text_reports
from ..sources.tables import probe_log
from .sql import RUNS_CTE, TOTALS_CTE, PARSED_LINES_CTE, with_ctes

# The target of the one-target daily report: the busiest monitored address.
BUSIEST_TARGET = "192.0.2.10"


def parse_log_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lines with their stamp, probe flags and status."""
    return lines_ops.parse_log(probe_log(spark, base_dir))


PARSED_LINES_SQL = with_ctes(PARSED_LINES_CTE) + """
SELECT target, seq, line, ts, is_failure, is_success, status FROM classified"""


def fill_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct line with the latest stamp at or before it in its target's log."""
    return run_ops.fill_timestamps(probe_log(spark, base_dir))


FILLED_STAMPS_SQL = with_ctes(RUNS_CTE) + """
SELECT target, seq, ts, effective_ts, status FROM filled"""


def detect_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of at least three lost probes not interrupted by a received probe."""
    return run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)


OUTAGES_SQL = with_ctes(RUNS_CTE) + """
SELECT target, run_id, start_ts, end_ts, fails, is_open FROM outages"""


def detect_outages_min1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every failure run, even a single lost probe."""
    return run_ops.detect_outages(probe_log(spark, base_dir), min_fails=1)


FAILURE_RUNS_SQL = with_ctes(RUNS_CTE) + """
SELECT target, run_id, start_ts, end_ts, fails, is_open FROM runs"""


def outages_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages rolled up by start hour, with each hour's availability."""
    outages = run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)
    return period_ops.outages_by_period(outages, "hour").select(
        "target", "period", "outages", "total_fails", "first_run_id", "availability_pct"
    )


_BUCKETS = """,
buckets AS (
  SELECT target, coalesce(substr(start_ts, 1, {n}), 'unknown') AS period,
    count(*)::BIGINT AS outages, sum(fails)::BIGINT AS total_fails, min(run_id)::BIGINT AS first_run_id
  FROM outages GROUP BY ALL
)"""
HOURLY_BUCKETS_CTE = _BUCKETS.format(n=13) + """,
hourly AS (
  SELECT *, CASE WHEN length(period) = 13 AND period <> 'unknown'
    THEN greatest(0.0, (3600.0 - total_fails) / 3600.0 * 100.0) END AS availability_pct
  FROM buckets
)"""
DAILY_BUCKETS_CTE = _BUCKETS.format(n=10)

HOURLY_BUCKETS_SQL = with_ctes(RUNS_CTE, HOURLY_BUCKETS_CTE) + """
SELECT target, period, outages, total_fails, first_run_id, availability_pct FROM hourly"""


def outages_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages rolled up by start day."""
    outages = run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)
    return period_ops.outages_by_period(outages, "day")


DAILY_BUCKETS_SQL = with_ctes(RUNS_CTE, DAILY_BUCKETS_CTE) + """
SELECT target, period, outages, total_fails, first_run_id FROM buckets"""


def availability_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received and lost lines, percentage up and downtime per target."""
    return avail.availability_totals(probe_log(spark, base_dir))


AVAILABILITY_TOTALS_SQL = with_ctes(PARSED_LINES_CTE, TOTALS_CTE) + """
SELECT target, ok, lost, availability_pct, downtime_seconds, downtime FROM totals_text"""


def outage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The outage list report of every target, also written as one text output per target."""
    report = cut_lineage(report_ops.outage_report(probe_log(spark, base_dir), min_fails=3))
    write_text_reports(report, "target", fresh_path(spark, "outage_report"))
    return report


OUTAGE_LINE_SQL = """coalesce(start_ts, 'None') || CASE WHEN end_ts IS NULL
      THEN ' -> (still down, ' || fails || ' packets lost)'
      ELSE ' -> ' || end_ts || ' (' || fails || ' packets lost)' END"""

OUTAGE_REPORT_SQL = with_ctes(RUNS_CTE) + f"""
SELECT target, row_number() OVER (PARTITION BY target ORDER BY run_id)::BIGINT AS line_no,
  {OUTAGE_LINE_SQL} AS text
FROM outages"""


def _summary_sql(bucket_cte: str, bucket_view: str, with_pct: bool) -> str:
    pct = (
        "|| CASE WHEN availability_pct IS NOT NULL THEN ', ' || printf('%.1f', availability_pct) || '% up' ELSE '' END"
        if with_pct
        else ""
    )
    return with_ctes(RUNS_CTE, bucket_cte, TOTALS_CTE) + f""",
bucket_lines AS (
  SELECT target, row_number() OVER (PARTITION BY target ORDER BY first_run_id)::BIGINT AS line_no,
    period || ': ' || outages || ' ' || CASE WHEN outages = 1 THEN 'outage' ELSE 'outages' END
      || ', ' || total_fails || ' packets lost' {pct} AS text
  FROM {bucket_view}
),
total_lines AS (
  SELECT t.target, (coalesce((SELECT count(*) FROM {bucket_view} b WHERE b.target = t.target), 0) + 1)::BIGINT AS line_no,
    'Total: ' || printf('%.1f', availability_pct) || '% up (' || ok || ' ok, ' || lost || ' lost), '
      || downtime || ' down' AS text
  FROM totals_text t
)
SELECT * FROM bucket_lines UNION ALL SELECT * FROM total_lines"""


def coarse_report_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly summary report of every target."""
    return report_ops.coarse_report(probe_log(spark, base_dir), min_fails=3, granularity="hour")


HOURLY_SUMMARY_SQL = _summary_sql(HOURLY_BUCKETS_CTE, "hourly", True)


def coarse_report_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary report of every target."""
    return report_ops.coarse_report(probe_log(spark, base_dir), min_fails=3, granularity="day")


DAILY_SUMMARY_SQL = _summary_sql(DAILY_BUCKETS_CTE, "buckets", False)


def single_target_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary report of the busiest target alone, over its whole log.

    The target filter reaches the Parquet scan, so only that target's lines are read.
    """
    log = probe_log(spark, base_dir).where(F.col("target") == F.lit(BUSIEST_TARGET))
    report = report_ops.coarse_report(log, min_fails=3, granularity="day")
    return report.select("line_no", "text")


BUSIEST_TARGET_SUMMARY_SQL = (
    f"SELECT line_no, text FROM ({DAILY_SUMMARY_SQL}) WHERE target = '{BUSIEST_TARGET}'"
)


def daily_reports_of_files(spark: SparkSession, folder: str | None, targets: dict[str, str], reports_to: str) -> DataFrame:
    """Daily reports straight from text logs, also written as one text output per target.

    Logs are the files `ping-<target>.log` in `folder` and those in `targets`, which names the
    target of each path. A missing file stops the job before it writes anything. Output: target,
    line_no, text.
    """
    logs = [read_named_log_files(spark, targets)] if targets else []
    if folder is not None:
        logs.append(read_log_files(spark, folder))
    if not logs:
        raise ValueError("name a folder or files to report on")
    # reading numbers the lines of every file, so it is done once, not for each step of the detection
    log = write_table(reduce(DataFrame.unionByName, logs), "lines_of_files")
    report = cut_lineage(report_ops.coarse_report(log, min_fails=3, granularity="day"))
    write_text_reports(report, "target", reports_to)
    return report
