"""Archived outage records from earlier reports: rendering, bucketing and reconciliation.

Records are kept as they were reported: stamps are text, possibly with a `T` separator or
only a date, and are sliced, never parsed. Rows with the same record_id are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import outage_line
from .periods import check_granularity, hourly_availability, period_of
from .scan import number_within


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record_id; repeated deliveries of a record collapse to one."""
    return records.dropDuplicates(["record_id"])


def archived_outage_lines(records: DataFrame) -> DataFrame:
    """Each record rendered as the outage list prints it. Output: record_id, target, text."""
    return distinct_records(records).select(
        "record_id", "target", outage_line("start_ts", "end_ts", "fails").alias("text")
    )


def archived_by_period(records: DataFrame, granularity: str = "hour") -> DataFrame:
    """Records per target and start bucket: outages, total_fails, first_record_id (+ hourly availability)."""
    check_granularity(granularity)
    buckets = distinct_records(records).groupBy("target", period_of("start_ts", granularity).alias("period")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
        F.min("record_id").alias("first_record_id"),
    )
    if granularity == "hour":
        buckets = buckets.withColumn("availability_pct", hourly_availability())
    return buckets


def archived_vs_detected(records: DataFrame, outages: DataFrame) -> DataFrame:
    """Per target: archived and detected outages matched pairwise on their start stamp.

    Within a (target, start) the n-th record (by record_id) pairs with the n-th outage (by
    run_id). Output: target, matched, archived_only, detected_only, fails_differ.
    """
    def ranked(rows: DataFrame, order: str) -> DataFrame:
        w = Window.partitionBy("target", "start_ts").orderBy(order)
        return rows.where(F.col("start_ts").isNotNull()).select(
            "target", "start_ts", "fails", F.row_number().over(w).alias("pos")
        )

    archived = ranked(distinct_records(records), "record_id").withColumnRenamed("fails", "a_fails")
    detected = ranked(outages, "run_id").withColumnRenamed("fails", "d_fails")
    paired = archived.join(detected, ["target", "start_ts", "pos"], "full_outer")
    return paired.groupBy("target").agg(
        F.sum((F.col("a_fails").isNotNull() & F.col("d_fails").isNotNull()).cast("long")).alias("matched"),
        F.sum(F.col("d_fails").isNull().cast("long")).alias("archived_only"),
        F.sum(F.col("a_fails").isNull().cast("long")).alias("detected_only"),
        F.sum((F.col("a_fails") != F.col("d_fails")).cast("long")).alias("fails_differ"),
    ).select(
        "target", "matched", "archived_only", "detected_only",
        F.coalesce(F.col("fails_differ"), F.lit(0)).cast("long").alias("fails_differ"),
    )


def numbered_buckets(buckets: DataFrame, first_col: str) -> DataFrame:
    """Bucket rows numbered 1, 2, … per target in first-seen order."""
    return number_within(buckets, "target", first_col)
