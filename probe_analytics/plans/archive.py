"""Jobs over archived outage records, and their reconciliation with detected outages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import period_line
from ..operators import archive, history
from ..operators import runs as run_ops
from ..sources.sinks import fresh_path, write_table
from ..sources.tables import outage_records, probe_log
from .outages import OUTAGE_LINE_SQL
from .sql import RUNS_CTE, with_ctes

RECORDS_CTE = """
records AS (SELECT DISTINCT ON (record_id) * FROM outage_records ORDER BY record_id)"""


def archived_outage_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived records rendered as outage report lines."""
    return archive.archived_outage_lines(outage_records(spark, base_dir))


ARCHIVED_LINES_SQL = "WITH " + RECORDS_CTE + f"""
SELECT record_id, target, {OUTAGE_LINE_SQL} AS text FROM records"""


def archived_outages_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived records per target and start hour, with hourly availability."""
    return archive.archived_by_period(outage_records(spark, base_dir), "hour")


_ARCHIVED_BUCKETS = """,
buckets AS (
  SELECT target, coalesce(substr(start_ts, 1, {n}), 'unknown') AS period, count(*)::BIGINT AS outages,
    sum(fails)::BIGINT AS total_fails, min(record_id)::BIGINT AS first_record_id
  FROM records GROUP BY 1, 2
)"""
ARCHIVED_HOURLY_CTE = _ARCHIVED_BUCKETS.format(n=13) + """,
hourly AS (
  SELECT *, CASE WHEN length(period) = 13 AND period <> 'unknown'
    THEN greatest(0.0, (3600.0 - total_fails) / 3600.0 * 100.0) END AS availability_pct FROM buckets
)"""
ARCHIVED_HOURLY_SQL = "WITH " + RECORDS_CTE + ARCHIVED_HOURLY_CTE + """
SELECT target, period, outages, total_fails, first_record_id, availability_pct FROM hourly"""


def archived_outages_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived records per target and start day."""
    return archive.archived_by_period(outage_records(spark, base_dir), "day")


ARCHIVED_DAILY_SQL = "WITH " + RECORDS_CTE + _ARCHIVED_BUCKETS.format(n=10) + """
SELECT target, period, outages, total_fails, first_record_id FROM buckets"""


def archived_period_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly summary lines for archived records, in first-seen bucket order."""
    buckets = archive.archived_by_period(outage_records(spark, base_dir), "hour")
    numbered = archive.numbered_buckets(buckets, "first_record_id")
    return numbered.select(
        "target", "line_no",
        period_line("period", "outages", "total_fails", "availability_pct").alias("text"),
    )


ARCHIVED_PERIOD_LINES_SQL = "WITH " + RECORDS_CTE + ARCHIVED_HOURLY_CTE + """
SELECT target, row_number() OVER (PARTITION BY target ORDER BY first_record_id)::BIGINT AS line_no,
  period || ': ' || outages || ' ' || CASE WHEN outages = 1 THEN 'outage' ELSE 'outages' END || ', '
    || total_fails || ' packets lost'
    || CASE WHEN availability_pct IS NOT NULL THEN ', ' || printf('%.1f', availability_pct) || '% up' ELSE '' END AS text
FROM hourly"""


def archived_vs_detected_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived records reconciled with outages recomputed from the log, per target."""
    outages = run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)
    return archive.archived_vs_detected(outage_records(spark, base_dir), outages)


RECONCILE_SQL = with_ctes(RUNS_CTE) + "," + RECORDS_CTE + """,
a AS (SELECT target, start_ts, fails, row_number() OVER (PARTITION BY target, start_ts ORDER BY record_id) AS pos
      FROM records WHERE start_ts IS NOT NULL),
d AS (SELECT target, start_ts, fails, row_number() OVER (PARTITION BY target, start_ts ORDER BY run_id) AS pos
      FROM outages WHERE start_ts IS NOT NULL),
p AS (SELECT coalesce(a.target, d.target) AS target, a.fails AS af, d.fails AS df
      FROM a FULL OUTER JOIN d ON a.target = d.target AND a.start_ts = d.start_ts AND a.pos = d.pos)
SELECT target, count(*) FILTER (WHERE af IS NOT NULL AND df IS NOT NULL)::BIGINT AS matched,
  count(*) FILTER (WHERE df IS NULL)::BIGINT AS archived_only, count(*) FILTER (WHERE af IS NULL)::BIGINT AS detected_only,
  count(*) FILTER (WHERE af <> df)::BIGINT AS fails_differ
FROM p GROUP BY target"""


def outage_report_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages that started on one day, detected over the whole log so edge-crossing runs stay whole."""
    from ..functions.text import outage_line

    window_from, window_to = REPORT_WINDOW
    outages = run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)
    kept = outages.where(
        F.col("start_ts").isNotNull() & (F.col("start_ts") >= F.lit(window_from)) & (F.col("start_ts") < F.lit(window_to))
    )
    return kept.select("target", "run_id", outage_line("start_ts", "end_ts", "fails").alias("text"))


# The day reported by the windowed outage report: [from, to) compared as text.
REPORT_WINDOW = ("2026-03-09 00:00:00", "2026-03-10 00:00:00")

REPORT_WINDOW_SQL = with_ctes(RUNS_CTE) + f"""
SELECT target, run_id, {OUTAGE_LINE_SQL} AS text FROM outages
WHERE start_ts IS NOT NULL AND start_ts >= '{REPORT_WINDOW[0]}' AND start_ts < '{REPORT_WINDOW[1]}'"""


def outage_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every outage once, from archived lists and the log; entries without a start are set aside as a table."""
    outages = run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)
    entries, undated = history.outage_entries(outage_records(spark, base_dir), outages)
    folder = fresh_path(spark, "outage_history")
    write_table(undated, "undated", f"{folder}/undated")
    return history.merge_entries(write_table(entries, "entries", f"{folder}/entries"))


HISTORY_SQL = with_ctes(RUNS_CTE) + "," + RECORDS_CTE + """,
entries AS (
  SELECT target, start_ts, end_ts, fails, 1 AS archived FROM records UNION ALL SELECT target, start_ts, end_ts, fails, 0 FROM outages
),
timed AS (
  SELECT *, CASE WHEN length(start_ts) = 19 AND start_ts NOT LIKE '%T%' THEN try_strptime(start_ts, '%Y-%m-%d %H:%M:%S') END AS s,
    CASE WHEN length(end_ts) = 19 AND end_ts NOT LIKE '%T%' THEN try_strptime(end_ts, '%Y-%m-%d %H:%M:%S') END AS e FROM entries
),
spans AS (SELECT * REPLACE (CASE WHEN e >= s THEN e END AS e) FROM timed WHERE s IS NOT NULL),
marked AS (
  SELECT *, s > max(coalesce(e, s)) OVER (PARTITION BY target ORDER BY s, e NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS opens FROM spans
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY target ORDER BY s, e NULLS FIRST ROWS UNBOUNDED PRECEDING) AS nth FROM marked
)
SELECT target, min(start_ts) AS start_ts, max(end_ts) FILTER (WHERE e IS NOT NULL) AS end_ts, max(fails)::BIGINT AS fails,
  sum(archived)::BIGINT AS archived, sum(1 - archived)::BIGINT AS detected
FROM numbered GROUP BY target, nth"""
