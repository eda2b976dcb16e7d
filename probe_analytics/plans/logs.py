"""Jobs that profile and summarise the log itself: quality, clock regressions, monitor
sessions, failure phrases, late deliveries, hourly and daily counts and the fleet overview.

Each job takes a SparkSession and the folder of stored tables. `*_SQL` constants state the
same results in plain SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import availability as avail
from ..operators import quality, replies
from ..operators import runs as run_ops
from ..sources.tables import probe_log, probe_output
from ..sources.sinks import write_table
from .sql import PARSED_LINES_CTE, RUNS_CTE, with_ctes


def log_quality_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: copies, missing or malformed stamps, empty and overlong lines."""
    return quality.log_quality_profile(probe_log(spark, base_dir))


LOG_QUALITY_SQL = r"""
WITH raw AS (SELECT target, count(*)::BIGINT AS rows FROM probe_log GROUP BY target),
d AS (SELECT DISTINCT target, seq, line FROM probe_log),
f AS (
  SELECT *, nullif(regexp_extract(coalesce(line, ''), '^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\]', 1), '') AS ts,
    regexp_matches(coalesce(line, ''), '(?i)no answer yet|Destination Host Unreachable|Network is unreachable|No route to host') AS is_failure,
    regexp_matches(coalesce(line, ''), '\d bytes from') AS is_success
  FROM d
),
agg AS (
  SELECT target, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE line IS NULL)::BIGINT AS null_lines,
    count(*) FILTER (WHERE line = '')::BIGINT AS empty_lines,
    count(*) FILTER (WHERE line IS NOT NULL AND line <> '' AND ts IS NULL)::BIGINT AS unstamped,
    count(*) FILTER (WHERE ts IS NOT NULL AND (substr(ts, 12, 2)::INT >= 24 OR substr(ts, 15, 2)::INT >= 60
      OR substr(ts, 18, 2)::INT >= 60 OR try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NULL))::BIGINT AS bad_dates,
    count(*) FILTER (WHERE length(line) > 1000)::BIGINT AS long_lines,
    count(*) FILTER (WHERE NOT is_failure AND NOT is_success)::BIGINT AS other_lines
  FROM f GROUP BY target
)
SELECT target, rows, lines, rows - lines AS copies, null_lines, empty_lines, unstamped, bad_dates, long_lines, other_lines
FROM raw JOIN agg USING (target)"""


def timestamp_regressions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logs whose stamps go backwards."""
    return quality.timestamp_regressions(probe_log(spark, base_dir))


REGRESSIONS_SQL = with_ctes(PARSED_LINES_CTE) + """,
stamped AS (
  SELECT target, seq, ts, lag(ts) OVER (PARTITION BY target ORDER BY seq) AS prev FROM classified WHERE ts IS NOT NULL
)
SELECT target, count(*)::BIGINT AS regressions, min(seq)::BIGINT AS first_seq FROM stamped WHERE ts < prev GROUP BY target"""


def monitor_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each log split into monitor sessions at the ping banner lines."""
    return quality.monitor_sessions(probe_log(spark, base_dir))


SESSIONS_SQL = with_ctes(PARSED_LINES_CTE) + """,
marked AS (
  SELECT *, sum(CASE WHEN (ts IS NULL AND starts_with(line, 'PING '))
      OR (ts IS NOT NULL AND starts_with(line, '[' || ts || '] PING ')) THEN 1 ELSE 0 END)
    OVER (PARTITION BY target ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS session
  FROM classified
)
SELECT target, session, min(seq)::BIGINT AS first_seq, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE is_success)::BIGINT AS ok, count(*) FILTER (WHERE is_failure)::BIGINT AS lost,
  first(ts ORDER BY seq) FILTER (WHERE ts IS NOT NULL) AS first_ts,
  last(ts ORDER BY seq) FILTER (WHERE ts IS NOT NULL) AS last_ts
FROM marked GROUP BY target, session"""


def failure_phrase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lost probes per target broken down by failure phrase."""
    return quality.failure_phrase_counts(probe_log(spark, base_dir))


PHRASES_SQL = with_ctes(PARSED_LINES_CTE) + """
SELECT target, count(*) FILTER (WHERE is_failure)::BIGINT AS failures,
  count(*) FILTER (WHERE regexp_matches(line, '(?i)no answer yet'))::BIGINT AS no_answer,
  count(*) FILTER (WHERE regexp_matches(line, '(?i)Destination Host Unreachable'))::BIGINT AS host_unreachable,
  count(*) FILTER (WHERE regexp_matches(line, '(?i)Network is unreachable'))::BIGINT AS network_unreachable,
  count(*) FILTER (WHERE regexp_matches(line, '(?i)No route to host'))::BIGINT AS no_route,
  count(*) FILTER (WHERE is_failure AND is_success)::BIGINT AS both_flags
FROM classified GROUP BY target HAVING count(*) FILTER (WHERE is_failure) > 0"""


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw output lines that reached the collector after a later line of the same target."""
    return quality.late_arrivals(probe_output(spark, base_dir))


LATE_ARRIVALS_SQL = """
WITH d AS (SELECT DISTINCT target, seq, received_at FROM probe_output WHERE received_at IS NOT NULL),
w AS (
  SELECT *, max(received_at) OVER (PARTITION BY target ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
  FROM d
)
SELECT target, seq, received_at, latest_before,
  (epoch_us(latest_before) - epoch_us(received_at)) / 1e6 AS lag_seconds
FROM w WHERE latest_before > received_at"""


def hourly_probe_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Received, lost and other lines per target and hour."""
    return avail.hourly_probe_counts(probe_log(spark, base_dir))


HOURLY_COUNTS_SQL = with_ctes(RUNS_CTE) + """
SELECT target, coalesce(substr(effective_ts, 1, 13), 'unknown') AS hour, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE is_success)::BIGINT AS ok, count(*) FILTER (WHERE is_failure)::BIGINT AS lost,
  count(*) FILTER (WHERE NOT is_success AND NOT is_failure)::BIGINT AS other
FROM filled GROUP BY 1, 2"""


def daily_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability and downtime per target and day."""
    return avail.daily_availability(probe_log(spark, base_dir))


DAILY_AVAILABILITY_SQL = with_ctes(RUNS_CTE) + """,
days AS (
  SELECT target, coalesce(substr(effective_ts, 1, 10), 'unknown') AS day,
    count(*) FILTER (WHERE is_success)::BIGINT AS ok, count(*) FILTER (WHERE is_failure)::BIGINT AS lost
  FROM filled GROUP BY 1, 2
)
SELECT target, day, ok, lost, ok::DOUBLE / (ok + lost)::DOUBLE * 100.0 AS availability_pct,
  CASE WHEN lost // 86400 = 1 THEN '1 day, ' WHEN lost // 86400 > 1 THEN CAST(lost // 86400 AS VARCHAR) || ' days, ' ELSE '' END
    || printf('%d:%02d:%02d', (lost % 86400) // 3600, (lost % 3600) // 60, lost % 60) AS downtime
FROM days WHERE ok + lost > 0"""


def target_summary_table(log_lines: DataFrame) -> DataFrame:
    """One row per target: volume, availability counts, first and last stamps, outages, state."""
    runs, counts = run_ops.runs_and_line_counts(log_lines)
    outages = runs.where(F.col("fails") >= 3).groupBy("target").agg(
        F.count(F.lit(1)).alias("outages"),
        F.max("fails").alias("longest_fails"),
        F.max(F.col("is_open").cast("int")).alias("_down"),
    )
    return counts.join(outages, "target", "left").select(
        "target", "lines", "ok", "lost", "first_seq", "last_seq", "first_ts", "last_ts",
        F.coalesce(F.col("outages"), F.lit(0)).cast("long").alias("outages"),
        F.coalesce(F.col("longest_fails"), F.lit(0)).cast("long").alias("longest_fails"),
        F.coalesce(F.col("_down") == 1, F.lit(False)).alias("is_down"),
    )


def target_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fleet overview table, written as a table and read back."""
    return write_table(target_summary_table(probe_log(spark, base_dir)), "target_summary")


TARGET_SUMMARY_SQL = with_ctes(RUNS_CTE) + """,
per_line AS (
  SELECT target, count(*)::BIGINT AS lines, count(*) FILTER (WHERE is_success)::BIGINT AS ok,
    count(*) FILTER (WHERE is_failure)::BIGINT AS lost, min(seq)::BIGINT AS first_seq, max(seq)::BIGINT AS last_seq,
    first(ts ORDER BY seq) FILTER (WHERE ts IS NOT NULL) AS first_ts, max_by(effective_ts, seq) AS last_ts
  FROM filled GROUP BY target
),
per_outage AS (
  SELECT target, count(*)::BIGINT AS outages, max(fails)::BIGINT AS longest_fails, bool_or(is_open) AS is_down
  FROM outages GROUP BY target
)
SELECT l.target, lines, ok, lost, first_seq, last_seq, first_ts, last_ts, coalesce(outages, 0)::BIGINT AS outages,
  coalesce(longest_fails, 0)::BIGINT AS longest_fails, coalesce(is_down, false) AS is_down
FROM per_line l LEFT JOIN per_outage o USING (target)"""


def compact_probe_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log without repeated deliveries, written as a table sorted for per-target scans."""
    log = probe_log(spark, base_dir)
    # Range partitioning on (target, seq) gives files of contiguous line ranges (a busy
    # target spans many files), satisfies the copy removal without a second shuffle, and
    # lets Parquet statistics skip files and row groups of other targets.
    compacted = (
        log.select("target", "seq", "line")
        .repartitionByRange("target", "seq")
        .dropDuplicates(["target", "seq"])
        .sortWithinPartitions("target", "seq")
    )
    return write_table(compacted, "compact_probe_log")


COMPACT_LOG_SQL = "SELECT DISTINCT target, seq, line FROM probe_log"


def round_trip_times_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Round-trip times of answered probes per target and hour, to see a connection getting slower."""
    return replies.round_trip_times_by_hour(probe_log(spark, base_dir))


ROUND_TRIPS_SQL = with_ctes(RUNS_CTE) + r""",
timed AS (
  SELECT target, coalesce(substr(effective_ts, 1, 13), 'unknown') AS hour,
    nullif(regexp_extract(line, ' time=([0-9]+(\.[0-9]+)?) ms', 1), '')::DOUBLE AS rtt
  FROM filled WHERE is_success
)
SELECT target, hour, count(*)::BIGINT AS replies, avg(rtt) AS mean_ms,
  list_sort(list(rtt))[(count(*) * 50 + 99) // 100] AS median_ms, list_sort(list(rtt))[(count(*) * 95 + 99) // 100] AS p95_ms, max(rtt) AS max_ms
FROM timed WHERE rtt IS NOT NULL GROUP BY target, hour"""


def unrecognised_message_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that count neither as lost nor as received, to find what outage detection misses."""
    return replies.message_patterns(probe_log(spark, base_dir))


MESSAGE_PATTERNS_SQL = with_ctes(PARSED_LINES_CTE) + r""",
messages AS (
  SELECT target, regexp_replace(CASE WHEN ts IS NOT NULL AND starts_with(line, '[' || ts || '] ') THEN substr(line, 23) ELSE line END, '\r$', '') AS message
  FROM classified WHERE status = 'other'
)
SELECT list_aggregate(list_transform(string_split(message, ' '), lambda w: CASE WHEN regexp_matches(w, '[0-9]') THEN '#' ELSE w END), 'string_agg', ' ') AS pattern,
  count(*)::BIGINT AS lines, count(DISTINCT target)::BIGINT AS targets, min(message) AS example
FROM messages GROUP BY pattern"""
