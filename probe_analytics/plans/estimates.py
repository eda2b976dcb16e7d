"""Approximate, sampled and learned figures over the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import availability as avail
from ..operators import estimates
from ..operators import forecast
from ..operators import runs as run_ops
from ..operators.lines import probe_flags
from ..sources.sinks import cut_lineage_together
from ..sources.tables import probe_log


def approx_outage_fails_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of lost probes per failure run, per target."""
    return estimates.run_length_quantiles(run_ops.failure_runs(probe_log(spark, base_dir)))


def approx_distinct_failing_targets_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate number of distinct targets that lost a probe, per day."""
    return estimates.distinct_failing_targets_by_day(probe_log(spark, base_dir))


def approx_top_failing_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Targets holding at least one percent of all lost probes."""
    return estimates.heavy_hitters(avail.distinct_flags(probe_log(spark, base_dir)))


def sampled_availability_estimate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Availability per target estimated from a ten percent sample of its lines."""
    return estimates.sampled_availability(probe_log(spark, base_dir), fraction=0.1)


def outage_forecast_next_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every target-hour for an outage start in the next hour."""
    lines = run_ops.annotate_lines(probe_flags(probe_log(spark, base_dir)))
    outages = run_ops.failure_runs_from_lines(lines).where(F.col("fails") >= run_ops.DEFAULT_MIN_FAILS)
    # the features read both tables several times, and each time would go through the whole log
    features = forecast.hour_features(*cut_lineage_together(avail.hourly_counts_of_lines(lines), outages.select("target", "start_ts")))
    return forecast.forecast_next_hour(features)
