"""Log quality and structure: copies, stamp defects, clock regressions, monitor sessions,
failure phrases and late deliveries.

Per-line facts are computed as narrow columns in the scan stage; the text itself never
crosses a shuffle. Ordered questions (the previous stamp, the running banner count, the
latest earlier arrival) use the chunked per-target scan of run detection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..functions.clock import is_real_time
from .lines import probe_flags
from .runs import annotate_lines, chunked_distinct
from .scan import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, bucket_of, exclusive_prefix, last_in_order

LONG_LINE_CHARS = 1000


def log_quality_profile(log_lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per target: stored rows, distinct lines, copies and defect counts over distinct lines.

    Output: target, rows, lines, copies, null_lines, empty_lines, unstamped, bad_dates,
    long_lines, other_lines.
    """
    facts = log_lines.select(
        "target",
        "seq",
        F.col("line").isNull().alias("is_null"),
        (F.col("line") == F.lit("")).alias("is_empty"),
        (F.char_length(F.col("line")) > LONG_LINE_CHARS).alias("is_long"),
        P.leading_stamp("line").alias("ts"),
        P.is_failure("line").alias("is_failure"),
        P.is_success("line").alias("is_success"),
    )
    # Stored rows and distinct lines are both counted after the one shuffle by (target, chunk).
    placed = facts.withColumn("chunk", bucket_of("seq", chunk_width)).repartition("target", "chunk")
    stored = placed.groupBy("target").agg(F.count(F.lit(1)).alias("rows"))
    lines = placed.distinct()
    lost_or_ok = F.col("is_failure") | F.col("is_success")
    counted = lines.groupBy("target").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("is_null").cast("long")).alias("null_lines"),
        F.sum(F.coalesce(F.col("is_empty"), F.lit(False)).cast("long")).alias("empty_lines"),
        F.sum((F.col("ts").isNull() & ~F.col("is_null") & ~F.coalesce(F.col("is_empty"), F.lit(False))).cast("long")).alias("unstamped"),
        F.sum((F.col("ts").isNotNull() & ~is_real_time("ts")).cast("long")).alias("bad_dates"),
        F.sum(F.coalesce(F.col("is_long"), F.lit(False)).cast("long")).alias("long_lines"),
        F.sum((~lost_or_ok).cast("long")).alias("other_lines"),
    )
    return stored.join(counted, "target").select(
        "target", "rows", "lines", (F.col("rows") - F.col("lines")).alias("copies"),
        "null_lines", "empty_lines", "unstamped", "bad_dates", "long_lines", "other_lines",
    )


def timestamp_regressions(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Targets whose stamps go backwards: stamped lines smaller (by code point) than the previous stamp.

    Output: target, regressions, first_seq.
    """
    lines = annotate_lines(probe_flags(log_lines), chunk_width, block_width)
    back = lines.where(F.col("ts").isNotNull() & (F.col("ts") < F.col("prior_ts")))
    return back.groupBy("target").agg(
        F.count(F.lit(1)).alias("regressions"), F.min("seq").alias("first_seq")
    )


def monitor_sessions(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Split each log at ping banner lines and summarise each monitor session.

    `session` is the number of banners at or before the line (0 before the first).
    Output: target, session, first_seq, lines, ok, lost, first_ts, last_ts.
    """
    facts = log_lines.select(
        "target", "seq", P.leading_stamp("line").alias("ts"),
        P.is_failure("line").alias("is_failure"), P.is_success("line").alias("is_success"),
        P.text_or_empty("line").alias("_text"),
    ).select(
        "target", "seq", "ts", "is_failure", "is_success",
        P.is_banner("_text", "ts").cast("long").alias("banner"),
    )
    rows = chunked_distinct(facts, chunk_width)
    upto = Window.partitionBy("target", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    local = rows.withColumn("_local", F.sum("banner").over(upto))
    per_chunk = rows.groupBy("target", "chunk").agg(F.sum("banner").alias("banners"))
    carried = exclusive_prefix(per_chunk, "target", "chunk", sums=["banners"], block_width=block_width)
    labelled = local.join(carried.select("target", "chunk", "prev_banners"), ["target", "chunk"]).withColumn(
        "session", F.col("prev_banners") + F.col("_local")
    )
    first_stamp = F.min(F.when(F.col("ts").isNotNull(), F.struct("seq", "ts")))
    return labelled.groupBy("target", "session").agg(
        F.min("seq").alias("first_seq"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
        first_stamp.getField("ts").alias("first_ts"),
        last_in_order("ts", "seq").alias("last_ts"),
    )


PHRASE_NAMES = ["no_answer", "host_unreachable", "network_unreachable", "no_route"]
PHRASE_COLUMNS = ["failures", *PHRASE_NAMES, "both_flags"]


def phrase_flags(log_lines: DataFrame) -> DataFrame:
    """Per line, whether it is a lost probe, which phrases say so, and whether it also is a reply.

    Output: target, seq and the flags in PHRASE_COLUMNS.
    """
    lost = P.is_failure("line")
    return log_lines.select(
        "target",
        "seq",
        lost.alias("failures"),
        *[P.has_phrase(phrase, "line").alias(name) for name, phrase in zip(PHRASE_NAMES, P.FAILURE_PHRASES)],
        (lost & P.is_success("line")).alias("both_flags"),
    )


def failure_phrase_counts(log_lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Per target: lost probes broken down by the failure phrase that reported them.

    Output: target, failures, no_answer, host_unreachable, network_unreachable, no_route, both_flags.
    """
    rows = chunked_distinct(phrase_flags(log_lines), chunk_width)
    counted = rows.groupBy("target").agg(*[F.sum(F.col(c).cast("long")).alias(c) for c in PHRASE_COLUMNS])
    return counted.where(F.col("failures") > 0)


def late_arrivals(
    raw_output: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Raw output lines that arrived after a line with a larger seq of the same target.

    Output: target, seq, received_at, latest_before, lag_seconds.
    """
    rows = (
        raw_output.where(F.col("received_at").isNotNull())
        .select("target", "seq", "received_at")
        .withColumn("chunk", bucket_of("seq", chunk_width))
        .repartition("target", "chunk")
        .distinct()
    )
    before = Window.partitionBy("target", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max("received_at").over(before))
    per_chunk = rows.groupBy("target", "chunk").agg(F.max("received_at").alias("latest"))
    carried = exclusive_prefix(per_chunk, "target", "chunk", maxes=["latest"], block_width=block_width)
    joined = local.join(carried.select("target", "chunk", "prev_latest"), ["target", "chunk"]).withColumn(
        "latest_before", F.greatest("_local_max", "prev_latest")
    )
    late = joined.where(F.col("latest_before") > F.col("received_at"))
    return late.select(
        "target",
        "seq",
        "received_at",
        "latest_before",
        (F.timestamp_diff("MICROSECOND", F.col("received_at"), F.col("latest_before")) / F.lit(1e6)).alias(
            "lag_seconds"
        ),
    )
