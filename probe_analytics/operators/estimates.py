"""Approximate and sampled figures: run-length quantiles, distinct failing targets per day,
heavy hitters among lost probes, and availability estimated from a sample of lines.

Sketches (`percentile_approx`, `approx_count_distinct`) are mergeable aggregates, so they
combine per task before any shuffle; their memory does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .lines import probe_flags
from .runs import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, annotate_lines

QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# The standard deviation; counts are then within 2% for all practical purposes.
DISTINCT_RSD = 0.004


def run_length_quantiles(runs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per target: number of failure runs and approximate median, 90th and 99th percentile of lost probes."""
    q = F.percentile_approx("fails", list(QUANTILES), accuracy)
    agg = runs.groupBy("target").agg(F.count(F.lit(1)).alias("runs"), q.alias("_q"))
    return agg.select(
        "target", "runs",
        *[F.col("_q")[i].cast("long").alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def distinct_failing_targets_by_day(
    log_lines: DataFrame,
    rsd: float = DISTINCT_RSD,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Per day of the carried stamp: estimated number of distinct targets with a lost probe."""
    lines = annotate_lines(probe_flags(log_lines), chunk_width, block_width)
    failing = lines.where(F.col("is_failure") & F.col("effective_ts").isNotNull())
    return failing.groupBy(F.substring("effective_ts", 1, 10).alias("day")).agg(
        F.approx_count_distinct("target", rsd).cast("double").alias("targets_est")
    )


def heavy_hitters(flags: DataFrame, share: float = 0.01) -> DataFrame:
    """Targets holding at least `share` of all lost probes, with their lost counts.

    `flags` are distinct flag rows. Counts per target are partial aggregates; the fleet total
    is a scalar subquery over those counts.
    """
    lost = flags.groupBy("target").agg(F.sum(F.col("is_failure").cast("long")).alias("lost"))
    total = lost.select(F.sum("lost")).scalar()
    return lost.where((F.col("lost") > 0) & (F.col("lost") >= F.lit(share) * total)).select(
        "target", F.col("lost").cast("double").alias("lost_est")
    )


def sampled_availability(log_lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Availability per target estimated from a Bernoulli sample of its lines.

    A line is in the sample when a hash of `(target, seq)` falls below `fraction`, so every
    copy of a line is in or out together and only the sample is shuffled. Returns the
    sampled line counts, the estimate and a 95% normal-approximation margin.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    draw = F.pmod(F.xxhash64(F.lit(seed), "target", "seq"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = probe_flags(log_lines.where(draw < F.lit(fraction))).distinct()
    counts = sample.groupBy("target").agg(
        F.count(F.lit(1)).alias("sampled_lines"),
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
    ).where((F.col("ok") + F.col("lost")) > 0)
    p = F.col("ok") / (F.col("ok") + F.col("lost"))
    return counts.select(
        "target", "sampled_lines", "ok", "lost",
        (p * F.lit(100.0)).alias("availability_est"),
        (F.lit(196.0) * F.sqrt(p * (F.lit(1.0) - p) / (F.col("ok") + F.col("lost")))).alias("margin_pct"),
        F.lit(fraction).alias("fraction"),
    )
