"""Time up, down and unwatched per target and day.

Only stamped lines tell that a monitor was running. Each one covers the seconds up to the next, if
that follows within a minute. Covered seconds are kept as one 60-bit mask a minute, so a clock that
steps back, or many lines in one second, can't count a second twice, and a task passes on one
number for each minute it has seen instead of one row for each line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from .lines import probe_flags
from .runs import DEFAULT_MIN_FAILS, annotate_lines, check_min_fails, failure_runs_from_lines
from .scan import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, exclusive_prefix, last_in_order

#: The longest silence, in seconds, over which a line still tells how its target was.
LONGEST_GAP = 60


def epoch_seconds(ts: str) -> Column:
    """Seconds from 1970 on of a wall-clock stamp; NULL unless it is a real calendar time."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_clock(ts))


def _spans(lines: DataFrame, block_width: int) -> DataFrame:
    """What each stamped line covers: target, run_id (NULL for a line outside failure runs), since, until."""
    failing = F.col("is_failure") | (~F.col("recovery") & F.coalesce("prior_kind", F.lit(False)))
    marks = lines.withColumn("since", epoch_seconds("ts")).where("since IS NOT NULL").select(
        "target", "chunk", "seq", F.struct("since", F.when(failing, F.col("run_id")).alias("run_id")).alias("mark")
    )
    following = F.lead("mark.since").over(Window.partitionBy("target", "chunk").orderBy("seq"))
    within = marks.select("target", "mark.run_id", "mark.since", following.alias("until"))
    chunks = marks.groupBy("target", "chunk").agg(
        F.min(F.struct("seq", "mark.since")).getField("since").alias("until"), last_in_order("mark", "seq").alias("mark")
    )
    between = exclusive_prefix(chunks, "target", "chunk", lasts=["mark"], block_width=block_width)
    spans = within.unionByName(between.select("target", "prev_mark.run_id", "prev_mark.since", "until"))
    return spans.where(F.col("until") - F.col("since") > 0).where(F.col("until") - F.col("since") <= LONGEST_GAP)


def watched_time_by_day(
    log_lines: DataFrame, min_fails: int = DEFAULT_MIN_FAILS,
    chunk_width: int = DEFAULT_CHUNK_WIDTH, block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Seconds of each day on which a target was watched: target, day, up_seconds, down_seconds, unwatched_seconds.

    A second is down if any line covers it from within an outage, that is from the first lost
    probe on and before the recovery. The three add up to a whole day.
    """
    check_min_fails(min_fails)
    lines = annotate_lines(probe_flags(log_lines), chunk_width, block_width)
    spans = _spans(lines, block_width).withColumn("minute", F.floor(F.col("since") / 60))

    def piece(later: int) -> Column:
        """The part of a span in its first minute or the one after, a bit for each second."""
        first = f"minute * 60 + {60 * later}"
        bits = [f"shiftleft(1L, int(greatest(0, least(60, {edge} - ({first})))))" for edge in ("until", "since")]
        return F.struct((F.col("minute") + later).alias("minute"), F.expr(" - ".join(bits)).alias("seconds"))

    pieces = spans.select("target", "run_id", F.explode(F.array(piece(0), piece(1))).alias("piece")).select("target", "run_id", "piece.*")
    minutes = pieces.where("seconds <> 0").groupBy("target", "run_id", "minute").agg(F.bit_or("seconds").alias("seconds"))
    outages = failure_runs_from_lines(lines).where(F.col("fails") >= min_fails).select("target", "run_id", F.lit(True).alias("outage"))
    minutes = minutes.join(outages, ["target", "run_id"], "left").groupBy("target", "minute").agg(
        F.bit_or("seconds").alias("covered"), F.coalesce(F.bit_or(F.when(F.col("outage"), F.col("seconds"))), F.lit(0)).alias("down")
    )
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("minute") / 1440).cast("int")).cast("string")
    days = minutes.groupBy("target", day.alias("day")).agg(
        F.sum(F.bit_count("covered")).alias("covered"), F.sum(F.bit_count("down")).alias("down_seconds")
    )
    return days.select(
        "target", "day", (F.col("covered") - F.col("down_seconds")).alias("up_seconds"), "down_seconds",
        (86_400 - F.col("covered")).alias("unwatched_seconds"),
    )
