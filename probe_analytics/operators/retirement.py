"""Replace the old lines of a log by one small record per target.

A record holds what detection and reports need to go on after the last retired line. With the
outages that closed before it, and the lines that were kept, it gives the same outages and the same
reports as the whole log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import is_real_time
from .lines import probe_flags
from .runs import DEFAULT_MIN_FAILS, OUTAGE_COLUMNS, continue_detection, runs_and_line_counts, state_from


def retirement_cuts(log_lines: DataFrame, cutoff: str) -> DataFrame:
    """Targets with lines to retire: target, kept_from_seq (NULL if no line is kept).

    The first line stamped at or after `cutoff` is kept, with all after it. A target whose earlier
    lines bear no real time keeps them, as nobody can tell how old they are.
    """
    real = is_real_time("ts")
    cuts = probe_flags(log_lines).where("target IS NOT NULL").groupBy("target").agg(
        F.min(F.when(real & (F.col("ts") >= cutoff), F.col("seq"))).alias("kept_from_seq"), F.min(F.when(real, F.col("seq"))).alias("dated")
    )
    return cuts.where("dated < kept_from_seq OR (dated IS NOT NULL AND kept_from_seq IS NULL)").drop("dated")


def split_log(log_lines: DataFrame, cuts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lines to retire and the lines to keep."""
    marked = log_lines.join(cuts.withColumn("cut", F.lit(True)), "target", "left")
    old = F.coalesce(F.col("cut") & (F.col("kept_from_seq").isNull() | (F.col("seq") < F.col("kept_from_seq"))), F.lit(False))
    return marked.where(old).select(log_lines.columns), marked.where(~old).select(log_lines.columns)


def summarise_retired(retired: DataFrame, cuts: DataFrame, min_fails: int = DEFAULT_MIN_FAILS) -> tuple[DataFrame, DataFrame]:
    """The record of each target, and the outages that ended within the retired lines.

    Record: target, kept_from_seq, retired_lines, ok, lost, recoveries, outages, last_ts, open_fails, open_start.
    """
    runs, counts = runs_and_line_counts(retired)
    closed = runs.where((F.col("fails") >= min_fails) & ~F.col("is_open")).select(*OUTAGE_COLUMNS)
    state = state_from(runs, counts).select("target", "open_fails", F.col("open_start_ts").alias("open_start"))
    record = (
        counts.join(state, "target").join(cuts, "target")
        .join(closed.groupBy("target").agg(F.count("*").alias("outages")), "target", "left")
    )
    return record.select(
        "target", "kept_from_seq", F.col("lines").alias("retired_lines"), "ok", "lost", "recoveries",
        F.coalesce("outages", F.lit(0)).alias("outages"), "last_ts", "open_fails", "open_start",
    ), closed


def continue_from_record(
    record: DataFrame, closed: DataFrame, log_lines: DataFrame, min_fails: int = DEFAULT_MIN_FAILS
) -> tuple[DataFrame, DataFrame]:
    """All outages of the whole log and its line counts (target, ok, lost), from a shortened log."""
    state = record.select(
        "target", F.lit(None).cast("bigint").alias("last_seq"), F.col("recoveries").alias("run_id"), "last_ts",
        "open_fails", F.col("open_start").alias("open_start_ts"), "ok", "lost",
    )
    changes, after = continue_detection(probe_flags(log_lines), state, min_fails)
    still_down = after.where(F.col("open_fails") >= min_fails).select(
        "target", "run_id", F.col("open_start_ts").alias("start_ts"), F.lit(None).cast("string").alias("end_ts"),
        F.col("open_fails").alias("fails"), F.lit(True).alias("is_open"),
    )
    return closed.unionByName(changes.where("NOT is_open")).unionByName(still_down), after.select("target", "ok", "lost")
