"""Monitors that have stopped writing, told from a stream of their raw output.

Silence never counts as lost probes, so no outage report shows it. What is kept for each target is
when it was last heard, one version for each micro-batch. A batch repeated after a failure starts from
the version before it and replaces what it wrote, so no report is made twice; and as only the latest
arrival counts, the result doesn't depend on the order of rows or on how they are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage
from .live import HISTORY, follow, last_version

MONITOR_SCHEMA = "target string, last_received timestamp_ntz, silent boolean, silent_seconds double"
#: Seconds without a line after which a monitor counts as silent.
PATIENCE = 600


def _monitors(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MONITOR_SCHEMA).parquet(f"{folder}/monitors/version={version}")


def expect_monitors(targets: DataFrame, folder: str) -> None:
    """Name the targets that should be heard of, before the first batch."""
    unheard = targets.where("target IS NOT NULL").select("target").distinct().select(
        "target", F.lit(None).cast("timestamp_ntz").alias("last_received"), F.lit(False).alias("silent"), F.lit(None).cast("double").alias("silent_seconds")
    )
    unheard.write.mode("overwrite").parquet(f"{folder}/monitors/version={HISTORY}")


def update_silence(output: DataFrame, folder: str, version: int, patience: int = PATIENCE) -> None:
    """Take in a batch of monitor output (target, received_at) and report whose silence began or ended.

    Time is told by the latest arrival over all targets. A target never heard is silent.
    """
    heard = output.where("target IS NOT NULL").groupBy("target").agg(F.max("received_at").alias("last_received"))
    before = _monitors(output.sparkSession, folder, version - 1).select("target", "last_received", "silent")
    known = before.unionByName(heard, allowMissingColumns=True).groupBy("target").agg(
        F.max("last_received").alias("last_received"), F.coalesce(F.max("silent"), F.lit(False)).alias("was_silent")
    )
    known = cut_lineage(known)
    now = F.lit(known.agg(F.max("last_received").cast("string")).first()[0]).cast("timestamp_ntz")
    seconds = F.timestamp_diff("MICROSECOND", F.col("last_received"), now) / 1e6
    state = known.withColumn("silent_seconds", seconds).withColumn("silent", F.coalesce(F.col("silent_seconds") > patience, F.lit(True)))
    changed = state.where("silent <> was_silent").select("target", "last_received", "silent", "silent_seconds")
    changed.write.mode("overwrite").parquet(f"{folder}/reports/version={version}")
    state.drop("was_silent").write.mode("overwrite").parquet(f"{folder}/monitors/version={version}")


def silence_reports(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """Targets that a batch found to have fallen silent (`silent`) or to be heard again."""
    return spark.read.schema(MONITOR_SCHEMA).parquet(f"{folder}/reports/version={version}")


def silent_now(spark: SparkSession, folder: str) -> DataFrame:
    """Silent targets after the last batch: target, last_received, silent_seconds."""
    return _monitors(spark, folder, last_version(spark, folder, "monitors")).where("silent").select("target", "last_received", "silent_seconds")


def follow_monitors(output: DataFrame, folder: str, patience: int = PATIENCE, available_now: bool = True):
    """Watch a stream of raw monitor output for silence; `expect_monitors` comes first."""
    return follow(output, lambda batch, n: update_silence(batch, folder, n, patience), f"{folder}/checkpoint", available_now)
