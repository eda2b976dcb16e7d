"""Fleet-wide jobs over detected outages and availability: durations, rankings, roll-ups
across targets, overlaps in time, thresholds and anomalies.

Each job takes a SparkSession and the folder of stored tables. `*_SQL` constants state the
same results in plain SQL for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import availability as avail
from ..operators import fleet as fleet_ops
from ..operators import runs as run_ops
from ..operators import sweep
from ..sources.tables import probe_log
from .sql import RUNS_CTE, TOTALS_CTE, PARSED_LINES_CTE, with_ctes

TOP_K = 20
THRESHOLDS = range(1, 11)
# Availability tiers, highest first: (label, lowest percentage in the tier).
UPTIME_TIERS = (("99.999", 99.999), ("99.99", 99.99), ("99.95", 99.95), ("99.9", 99.9), ("99.0", 99.0))
BELOW_TIERS = "below 99.0"
HOURS_PER_YEAR = 8760


def _outages(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.detect_outages(probe_log(spark, base_dir), min_fails=3)


def _runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_ops.failure_runs(probe_log(spark, base_dir))


def outage_durations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wall-clock length of each outage."""
    return fleet_ops.outage_durations(_outages(spark, base_dir))


_REAL_TIME = """CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}')
  AND substr({c}, 12, 2)::INT < 24 AND substr({c}, 15, 2)::INT < 60 AND substr({c}, 18, 2)::INT < 60
  THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"""
DURATIONS_CTE = f""",
durations AS (
  SELECT target, run_id, start_ts, end_ts, fails,
    (epoch({_REAL_TIME.format(c='end_ts')}) - epoch({_REAL_TIME.format(c='start_ts')}))::BIGINT AS duration_seconds
  FROM outages
)"""
OUTAGE_DURATIONS_SQL = with_ctes(RUNS_CTE, DURATIONS_CTE) + """
SELECT * FROM durations"""


def outage_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target: outage count, timed outages, mean and longest duration, lost probes."""
    return fleet_ops.outage_duration_stats(fleet_ops.outage_durations(_outages(spark, base_dir)))


DURATION_STATS_SQL = with_ctes(RUNS_CTE, DURATIONS_CTE) + """
SELECT target, count(*)::BIGINT AS outages, count(duration_seconds)::BIGINT AS timed,
  avg(duration_seconds)::DOUBLE AS mean_duration_seconds, max(duration_seconds)::BIGINT AS max_duration_seconds,
  sum(fails)::BIGINT AS total_fails
FROM durations GROUP BY target"""


def fleet_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets down, outages, lost probes and open outages per start day."""
    return fleet_ops.fleet_by_start(_outages(spark, base_dir), 10, "day", True)


FLEET_DAILY_SQL = with_ctes(RUNS_CTE) + """
SELECT coalesce(substr(start_ts, 1, 10), 'unknown') AS day, count(DISTINCT target)::BIGINT AS targets,
  count(*)::BIGINT AS outages, sum(fails)::BIGINT AS total_fails, count(*) FILTER (WHERE is_open)::BIGINT AS open_outages
FROM outages GROUP BY 1"""


def fleet_outage_starts_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets down, outages and lost probes per start hour."""
    return fleet_ops.fleet_by_start(_outages(spark, base_dir), 13, "hour", False)


FLEET_HOURLY_SQL = with_ctes(RUNS_CTE) + """
SELECT coalesce(substr(start_ts, 1, 13), 'unknown') AS hour, count(DISTINCT target)::BIGINT AS targets,
  count(*)::BIGINT AS outages, sum(fails)::BIGINT AS total_fails
FROM outages GROUP BY 1"""


def outage_hour_of_day_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outage starts by hour of day across all targets and days."""
    return fleet_ops.hour_of_day_profile(_outages(spark, base_dir))


HOUR_OF_DAY_SQL = with_ctes(RUNS_CTE) + """
SELECT substr(start_ts, 12, 2) AS hour_of_day, count(*)::BIGINT AS outages, sum(fails)::BIGINT AS total_fails,
  count(DISTINCT target)::BIGINT AS targets
FROM outages WHERE start_ts IS NOT NULL GROUP BY 1"""


def longest_outages_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty outages with the most lost probes."""
    order = [F.col("fails").desc(), F.col("target").asc(), F.col("run_id").asc()]
    return fleet_ops.top_ranked(_outages(spark, base_dir), order, TOP_K, run_ops.OUTAGE_COLUMNS)


LONGEST_TOP_SQL = with_ctes(RUNS_CTE) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fails DESC, target, run_id)::BIGINT AS rank,
    target, run_id, start_ts, end_ts, fails, is_open FROM outages
) WHERE rank <= 20"""


def longest_outage_per_target(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target's worst outage and its number of outages."""
    return fleet_ops.longest_outage_per_target(_outages(spark, base_dir))


LONGEST_PER_TARGET_SQL = with_ctes(RUNS_CTE) + """
SELECT target, run_id, start_ts, end_ts, fails, is_open, outages FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY fails DESC, run_id) AS pos,
    count(*) OVER (PARTITION BY target)::BIGINT AS outages FROM outages
) WHERE pos = 1"""


def open_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets still down at the end of their log, with the stamp of their last line."""
    log = probe_log(spark, base_dir)
    outages = run_ops.detect_outages(log, min_fails=3).where(F.col("is_open"))
    last = avail.distinct_flags(log).groupBy("target").agg(run_ops.last_in_order("ts", "seq").alias("last_ts"))
    return outages.join(last, "target", "left").select("target", "run_id", "start_ts", "fails", "last_ts")


OPEN_OUTAGES_SQL = with_ctes(RUNS_CTE) + """,
last_line AS (SELECT target, max_by(effective_ts, seq) AS last_ts FROM filled GROUP BY target)
SELECT o.target, o.run_id, o.start_ts, o.fails, l.last_ts FROM outages o LEFT JOIN last_line l USING (target)
WHERE o.is_open"""


def worst_availability_top20(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty targets with the lowest overall availability."""
    totals = avail.availability_totals(probe_log(spark, base_dir))
    order = [F.col("availability_pct").asc(), F.col("lost").desc(), F.col("target").asc()]
    return fleet_ops.top_ranked(totals, order, TOP_K, ["target", "ok", "lost", "availability_pct"])


WORST_AVAILABILITY_SQL = with_ctes(PARSED_LINES_CTE, TOTALS_CTE) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY availability_pct, lost DESC, target)::BIGINT AS rank,
    target, ok, lost, availability_pct FROM totals_text
) WHERE rank <= 20"""


def uptime_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each target's availability placed in the usual uptime tiers, with downtime per year."""
    totals = avail.availability_totals(probe_log(spark, base_dir))
    tier = F.lit(BELOW_TIERS)
    for label, floor in reversed(UPTIME_TIERS):
        tier = F.when(F.col("availability_pct") >= F.lit(floor), F.lit(label)).otherwise(tier)
    return totals.select(
        "target",
        "availability_pct",
        tier.alias("tier"),
        ((F.lit(100.0) - F.col("availability_pct")) / F.lit(100.0) * F.lit(float(HOURS_PER_YEAR))).alias(
            "yearly_downtime_hours"
        ),
    )


UPTIME_TIERS_SQL = with_ctes(PARSED_LINES_CTE, TOTALS_CTE) + """
SELECT target, availability_pct,
  CASE WHEN availability_pct >= 99.999 THEN '99.999' WHEN availability_pct >= 99.99 THEN '99.99'
       WHEN availability_pct >= 99.95 THEN '99.95' WHEN availability_pct >= 99.9 THEN '99.9'
       WHEN availability_pct >= 99.0 THEN '99.0' ELSE 'below 99.0' END AS tier,
  (100.0 - availability_pct) / 100.0 * 8760.0 AS yearly_downtime_hours
FROM totals_text"""


def outage_threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outages per target for every threshold from 1 to 10."""
    runs = _runs(spark, base_dir)
    swept = runs.withColumn("min_fails", F.explode(F.array(*[F.lit(k).cast("long") for k in THRESHOLDS])))
    return swept.where(F.col("fails") >= F.col("min_fails")).groupBy("target", "min_fails").agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
        F.sum(F.col("is_open").cast("long")).alias("open_outages"),
    )


THRESHOLD_SWEEP_SQL = with_ctes(RUNS_CTE) + """
SELECT target, k::BIGINT AS min_fails, count(*)::BIGINT AS outages, sum(fails)::BIGINT AS total_fails,
  count(*) FILTER (WHERE is_open)::BIGINT AS open_outages
FROM runs, range(1, 11) t(k) WHERE fails >= k GROUP BY target, k"""


def flapping_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty targets with the most brief losses that recovered before counting as outages."""
    runs = _runs(spark, base_dir)
    counts = runs.groupBy("target").agg(
        F.sum(((F.col("fails") <= 2) & ~F.col("is_open")).cast("long")).alias("blips"),
        F.sum((F.col("fails") >= 3).cast("long")).alias("outages"),
    ).where(F.col("blips") > 0)
    order = [F.col("blips").desc(), F.col("target").asc()]
    return fleet_ops.top_ranked(counts, order, TOP_K, ["target", "blips", "outages"])


FLAPPING_SQL = with_ctes(RUNS_CTE) + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY blips DESC, target)::BIGINT AS rank, target, blips, outages FROM (
    SELECT target, count(*) FILTER (WHERE fails <= 2 AND NOT is_open)::BIGINT AS blips,
      count(*) FILTER (WHERE fails >= 3)::BIGINT AS outages FROM runs GROUP BY target
  ) WHERE blips > 0
) WHERE rank <= 20"""


def co_outage_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of targets whose outages overlapped in time."""
    return fleet_ops.co_outage_pairs(_outages(spark, base_dir))


CLOSED_CTE = """,
closed AS (SELECT * FROM outages WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts <= end_ts)"""
CO_OUTAGE_PAIRS_SQL = with_ctes(RUNS_CTE, CLOSED_CTE) + """
SELECT a.target AS target_a, b.target AS target_b, count(*)::BIGINT AS overlaps,
  min(greatest(a.start_ts, b.start_ts)) AS first_overlap
FROM closed a JOIN closed b ON a.target < b.target AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
GROUP BY 1, 2"""


def incident_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chains of overlapping outages across the fleet, one row per outage with its incident."""
    return fleet_ops.incident_clusters(_outages(spark, base_dir))


INCIDENTS_SQL = with_ctes(RUNS_CTE, CLOSED_CTE) + """,
ordered AS (
  SELECT *, max(end_ts) OVER (ORDER BY start_ts, target, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM closed
),
labelled AS (
  SELECT *, sum(CASE WHEN reach IS NULL OR start_ts > reach THEN 1 ELSE 0 END)
    OVER (ORDER BY start_ts, target, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS incident
  FROM ordered
)
SELECT target, run_id, min(start_ts) OVER w AS incident_start, max(end_ts) OVER w AS incident_end,
  count(*) OVER w AS incident_outages,
  (SELECT count(DISTINCT l2.target) FROM labelled l2 WHERE l2.incident = labelled.incident)::BIGINT AS incident_targets
FROM labelled WINDOW w AS (PARTITION BY incident)"""


def anomalous_loss_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which a target lost far more probes than usual for it (mean + 3 sd)."""
    hours = avail.hourly_probe_counts(probe_log(spark, base_dir)).where(F.col("hour") != F.lit("unknown"))
    stats = hours.groupBy("target").agg(
        F.avg(F.col("lost").cast("double")).alias("mean_lost"),
        F.stddev_pop(F.col("lost").cast("double")).alias("sd_lost"),
    )
    return hours.join(stats, "target").where(
        F.col("lost") > F.col("mean_lost") + F.lit(3.0) * F.col("sd_lost")
    ).select("target", "hour", "lost", "mean_lost", "sd_lost")


HOURLY_COUNTS_CTE = """,
hourly_counts AS (
  SELECT target, coalesce(substr(effective_ts, 1, 13), 'unknown') AS hour, count(*)::BIGINT AS lines,
    count(*) FILTER (WHERE is_success)::BIGINT AS ok, count(*) FILTER (WHERE is_failure)::BIGINT AS lost,
    count(*) FILTER (WHERE NOT is_success AND NOT is_failure)::BIGINT AS other
  FROM filled GROUP BY 1, 2
)"""
ANOMALOUS_HOURS_SQL = with_ctes(RUNS_CTE, HOURLY_COUNTS_CTE) + """,
known AS (SELECT * FROM hourly_counts WHERE hour <> 'unknown'),
stats AS (SELECT target, avg(lost::DOUBLE) AS mean_lost, stddev_pop(lost::DOUBLE) AS sd_lost FROM known GROUP BY target)
SELECT k.target, k.hour, k.lost, s.mean_lost, s.sd_lost FROM known k JOIN stats s USING (target)
WHERE k.lost > s.mean_lost + 3.0 * s.sd_lost"""


def time_between_outages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds from each outage's start back to the start of the target's previous outage."""
    return fleet_ops.time_between_outages(_outages(spark, base_dir))


TIME_BETWEEN_SQL = with_ctes(RUNS_CTE) + f""",
paired AS (
  SELECT target, run_id, start_ts, lag(start_ts) OVER (PARTITION BY target ORDER BY run_id) AS prev_start_ts
  FROM outages
)
SELECT target, run_id, start_ts, prev_start_ts,
  (epoch({_REAL_TIME.format(c='start_ts')}) - epoch({_REAL_TIME.format(c='prev_start_ts')}))::BIGINT AS seconds_since_prev
FROM paired"""


def targets_down_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many targets are down at once: many together hint at the monitor's own connection."""
    runs, counts = run_ops.runs_and_line_counts(probe_log(spark, base_dir))
    outages = runs.where("fails >= 3").join(counts.select("target", "last_ts"), "target")
    end = F.when(F.col("is_open"), F.col("last_ts")).otherwise(F.col("end_ts"))
    return sweep.targets_down_over_time(outages.select("target", "start_ts", end.alias("end_ts")))


TARGETS_DOWN_SQL = with_ctes(RUNS_CTE) + """,
spans AS (
  SELECT target, start_ts, CASE WHEN is_open THEN last_ts ELSE end_ts END AS end_ts
  FROM outages JOIN (SELECT target, last(effective_ts ORDER BY seq) AS last_ts FROM filled GROUP BY target) USING (target)
),
stamps AS (SELECT start_ts AS ts FROM spans WHERE start_ts < end_ts UNION SELECT end_ts FROM spans WHERE start_ts < end_ts),
counted AS (
  SELECT ts, (SELECT count(DISTINCT target) FROM spans WHERE start_ts <= ts AND ts < end_ts)::BIGINT AS targets_down FROM stamps
)
SELECT ts, targets_down FROM counted
QUALIFY targets_down <> coalesce(lag(targets_down) OVER (ORDER BY ts), 0)"""
