"""What the lines say besides lost or received: round-trip times, and messages of other kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from .periods import UNKNOWN_PERIOD
from .runs import annotate_lines

ROUND_TRIP = r" time=([0-9]+(?:\.[0-9]+)?) ms"
#: From the start of a word to its end, if it has a digit. Possessive, so long words are read once.
WORD_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def round_trip_times_by_hour(log_lines: DataFrame) -> DataFrame:
    """Count, mean, median, 95th percentile and maximum of answered probes' round-trip times.

    Percentiles are values that occur: the smallest that so many percent don't exceed. They come
    from running sums over how often each distinct time occurs, which are few. Output: target,
    hour (of the latest stamp, or `unknown`), replies, mean_ms, median_ms, p95_ms, max_ms.
    """
    time = F.nullif(F.regexp_extract(P.text_or_empty("line"), ROUND_TRIP, 1), F.lit("")).cast("double")
    flags = log_lines.select(
        "target", "seq", P.leading_stamp("line").alias("ts"), P.is_failure("line").alias("is_failure"), P.is_success("line").alias("is_success"), time.alias("rtt")
    )
    timed = annotate_lines(flags).where("is_success AND rtt IS NOT NULL")
    hour = F.coalesce(F.substring("effective_ts", 1, 13), F.lit(UNKNOWN_PERIOD))
    times = timed.groupBy("target", hour.alias("hour"), "rtt").agg(F.count("*").alias("n"))
    of_hour = Window.partitionBy("target", "hour")
    placed = times.select(
        "*",
        F.sum("n").over(of_hour).alias("all"),
        F.sum("n").over(of_hour.orderBy("rtt").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"),
    )

    def percentile(percent: int):
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("rtt")))

    return placed.groupBy("target", "hour").agg(
        F.sum("n").alias("replies"),
        (F.sum(F.col("n") * F.col("rtt")) / F.sum("n")).alias("mean_ms"),
        percentile(50).alias("median_ms"),
        percentile(95).alias("p95_ms"),
        F.max("rtt").alias("max_ms"),
    )


def message_patterns(log_lines: DataFrame) -> DataFrame:
    """Lines that are neither lost nor received probes, by message with `#` for words with digits.

    Counted by pattern and target first, so one very common pattern is spread over tasks. Output:
    pattern, lines, targets, example (the first such message in text order).
    """
    text = P.text_or_empty("line")
    other = log_lines.where(~P.is_failure("line") & ~P.is_success("line")).select("target", "seq", text.alias("line")).distinct()
    stamped = F.concat(F.lit("["), P.leading_stamp("line"), F.lit("] "))
    message = F.when(F.startswith("line", stamped), F.expr("substring(line, 23)")).otherwise(F.col("line"))
    messages = other.select("target", F.regexp_replace(message, r"\r\z", "").alias("message"))
    patterns = messages.withColumn("pattern", F.regexp_replace("message", WORD_WITH_DIGIT, "#"))
    by_target = patterns.groupBy("pattern", "target").agg(F.count("*").alias("lines"), F.min("message").alias("example"))
    return by_target.groupBy("pattern").agg(F.sum("lines").alias("lines"), F.count("*").alias("targets"), F.min("example").alias("example"))
