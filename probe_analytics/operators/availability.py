"""Availability from every received and lost probe line, not only those in outages.

A line with both flags counts as received and as lost. Downtime is one second per lost
probe, the monitor's probe interval. All counts are plain grouped aggregates, so each task
combines its rows before the shuffle and a busy target costs one small row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import duration_text
from .lines import probe_flags
from .periods import UNKNOWN_PERIOD
from .runs import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, annotate_lines, chunked_distinct


def availability_pct(ok: str = "ok", lost: str = "lost"):
    """`ok / (ok + lost) * 100`, NULL when there is no probe line at all."""
    return F.try_divide(F.col(ok).cast("double"), (F.col(ok) + F.col(lost)).cast("double")) * F.lit(100.0)


def _counts(rows: DataFrame, keys: list) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
    )


def distinct_flags(log_lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Stamp and flags of each distinct `(target, seq)` line, laid out as run detection reads them."""
    return chunked_distinct(probe_flags(log_lines), chunk_width)


def availability_totals(log_lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per target: ok and lost lines, percentage up and downtime; targets with no probe line are left out.

    Output: target, ok, lost, availability_pct, downtime_seconds, downtime.
    """
    return totals_from_flags(distinct_flags(log_lines, chunk_width))


def totals_from_flags(flags: DataFrame) -> DataFrame:
    """Availability totals from distinct flag rows (see `availability_totals`)."""
    counts = _counts(flags, ["target"]).where((F.col("ok") + F.col("lost")) > 0)
    return counts.select(
        "target",
        "ok",
        "lost",
        availability_pct().alias("availability_pct"),
        F.col("lost").alias("downtime_seconds"),
        duration_text("lost").alias("downtime"),
    )


def counts_to_totals(counts: DataFrame) -> DataFrame:
    """Availability totals from per-target ok and lost counts; targets with neither are left out."""
    return counts.where((F.col("ok") + F.col("lost")) > 0).select(
        "target",
        "ok",
        "lost",
        availability_pct().alias("availability_pct"),
        F.col("lost").alias("downtime_seconds"),
        duration_text("lost").alias("downtime"),
    )


def _bucket(length: int):
    return F.coalesce(F.substring("effective_ts", 1, length), F.lit(UNKNOWN_PERIOD))


def hourly_probe_counts(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Lines, received, lost and other lines per target and hour of the carried stamp.

    Output: target, hour, lines, ok, lost, other.
    """
    return hourly_counts_of_lines(annotate_lines(probe_flags(log_lines), chunk_width, block_width))


def hourly_counts_of_lines(annotated: DataFrame) -> DataFrame:
    """As `hourly_probe_counts`, from the result of `annotate_lines`."""
    return annotated.groupBy("target", _bucket(13).alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
        F.sum((~F.col("is_success") & ~F.col("is_failure")).cast("long")).alias("other"),
    )


def daily_availability(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Availability and downtime per target and day of the carried stamp.

    Output: target, day, ok, lost, availability_pct, downtime.
    """
    lines = annotate_lines(probe_flags(log_lines), chunk_width, block_width)
    counts = _counts(lines, ["target", _bucket(10).alias("day")]).where((F.col("ok") + F.col("lost")) > 0)
    return counts.select(
        "target", "day", "ok", "lost",
        availability_pct().alias("availability_pct"),
        duration_text("lost").alias("downtime"),
    )
