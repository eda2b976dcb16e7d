"""Report tables: the human-readable outage list and the hourly or daily summary.

A report is a DataFrame of `(target, line_no, text)`; `line_no` gives the order of lines
within a target's report. Rendering uses built-in string functions only, and numbering is a
window per target over the report's own rows, which number at most one per outage or
bucket (plus a total line), never one per log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import outage_line, period_line, total_line
from .availability import counts_to_totals
from .periods import check_granularity, outages_by_period
from ..sources.sinks import cut_lineage
from .scan import number_within
from .runs import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, DEFAULT_MIN_FAILS, check_min_fails, detect_outages
from .runs import runs_and_line_counts

REPORT_COLUMNS = ["target", "line_no", "text"]


def outage_lines(outages: DataFrame) -> DataFrame:
    """One report line per outage, numbered 1, 2, … per target in run order."""
    numbered = number_within(outages, "target", "run_id")
    return numbered.select("target", "line_no", outage_line("start_ts", "end_ts", "fails").alias("text"))


def outage_report(
    log_lines: DataFrame,
    min_fails: int = DEFAULT_MIN_FAILS,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """The outage list of every target, one line per outage in log order."""
    check_min_fails(min_fails)
    return outage_lines(detect_outages(log_lines, min_fails, chunk_width, block_width))


def summary_lines(periods: DataFrame, totals: DataFrame, first_col: str = "first_run_id") -> DataFrame:
    """Bucket lines in first-seen order, then the total line last, per target.

    `periods` has target, period, outages, total_fails, `first_col` and optionally
    availability_pct; `totals` has target, ok, lost, availability_pct, downtime.
    """
    pct = "availability_pct" if "availability_pct" in periods.columns else None
    periods = cut_lineage(periods)
    buckets = number_within(periods, "target", first_col, materialize=False).select(
        "target", "line_no", period_line("period", "outages", "total_fails", pct).alias("text")
    )
    # The total line follows the last bucket line of its target.
    bucket_counts = periods.groupBy("target").agg(F.count(F.lit(1)).alias("buckets"))
    total = totals.join(bucket_counts, "target", "left").select(
        "target",
        (F.coalesce(F.col("buckets"), F.lit(0)) + F.lit(1)).cast("long").alias("line_no"),
        total_line("ok", "lost", "availability_pct", "downtime").alias("text"),
    )
    return buckets.unionByName(total)


def coarse_report(
    log_lines: DataFrame,
    min_fails: int = DEFAULT_MIN_FAILS,
    granularity: str = "hour",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """The hourly or daily summary of every target: bucket lines, then the total line.

    Totals count every line, so they need not agree with the outage buckets. Runs and line
    counts come from one scan and one shuffle of the log.
    """
    check_min_fails(min_fails)
    check_granularity(granularity)
    runs, counts = runs_and_line_counts(log_lines, chunk_width, block_width)
    outages = runs.where(F.col("fails") >= F.lit(min_fails))
    periods = outages_by_period(outages, granularity)
    totals = counts_to_totals(counts)
    return summary_lines(periods, totals)


TOTAL = "total"


def summary_texts(periods: DataFrame, totals: DataFrame) -> DataFrame:
    """The lines of `summary_lines` by what they are about: target, period (`total` for the last), text."""
    pct = "availability_pct" if "availability_pct" in periods.columns else None
    lines = periods.select("target", "period", period_line("period", "outages", "total_fails", pct).alias("text"))
    return lines.unionByName(
        totals.select("target", F.lit(TOTAL).alias("period"), total_line("ok", "lost", "availability_pct", "downtime").alias("text"))
    )


def report_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two results of `summary_texts`: target, period, old_text, new_text.

    A text is NULL where the report has no such line.
    """
    both = old.withColumnRenamed("text", "old_text").join(new.withColumnRenamed("text", "new_text"), ["target", "period"], "full")
    return both.where(~F.col("old_text").eqNullSafe(F.col("new_text")))
