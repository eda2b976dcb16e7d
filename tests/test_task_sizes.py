"""However long the log, no task gets more than its share of lines."""

from __future__ import annotations

from pyspark.sql import functions as F

from probe_analytics.operators import fleet, runs, scan
from probe_analytics.streaming import live


def _flags(spark, lines: int):
    stamp = F.date_format(F.timestamp_seconds("id"), "yyyy-MM-dd HH:mm:ss")
    return spark.range(lines).select(
        F.floor(F.col("id") / 1000).cast("string").alias("target"), F.col("id").alias("seq"), stamp.alias("ts"),
        (F.col("id") % 7 < 3).alias("is_failure"), (F.col("id") % 7 >= 3).alias("is_success"),
    )


def test_a_task_of_run_detection_gets_a_bounded_number_of_lines(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_A_TASK", 200)
    lines = runs.chunked_distinct(_flags(spark, 4000), chunk_width=50)
    sizes = [row["count"] for row in lines.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 4000
    assert max(sizes) < 1000


def test_live_tables_store_a_long_history_by_many_tasks(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(scan, "ROWS_A_TASK", 200)
    monkeypatch.setattr(runs.chunked_distinct, "__defaults__", (50,))
    live.update_outages(_flags(spark, 2000), str(tmp_path), live.HISTORY)
    assert len([*tmp_path.glob("flags/rows/*/part-*.parquet")]) > 4
    assert live.outages_now(spark, str(tmp_path)).count() == 286


def test_pairs_of_targets_down_in_the_same_hour_are_shared_out(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_A_TASK", 2000)
    monkeypatch.setattr(scan, "BLOCK_SIDE", 16, raising=False)
    outages = spark.range(200).select(
        F.format_string("t%03d", "id").alias("target"), F.col("id").alias("run_id"),
        F.lit("2026-03-02 10:00:00").alias("start_ts"), F.lit("2026-03-02 10:30:00").alias("end_ts"),
    )
    pairs = fleet.co_outage_pairs(outages)
    assert {(r.overlaps, r.first_overlap) for r in pairs.collect()} == {(1, "2026-03-02 10:00:00")}
    sizes = [row["count"] for row in pairs.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert sum(sizes) == 200 * 199 // 2
    assert max(sizes) < 2000


def test_a_join_of_pairs_meets_every_pair_once_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(scan, "ROWS_A_TASK", 2000)
    monkeypatch.setattr(scan, "BLOCK_SIDE", 16)
    left = spark.range(150).select(F.lit(1).alias("hour"), F.col("id").alias("a"))
    right = spark.range(250).select((F.col("id") % 5).cast("int").alias("hour"), F.col("id").alias("b"))
    left, right, _ = scan.deal_out_pairs(left, right, "hour")
    met = left.join(right, ["hour", *scan.BLOCK_COLUMNS])
    assert met.select("a", "b").distinct().count() == met.count() == 150 * 50
    sizes = [row["count"] for row in met.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert max(sizes) < 5000
