"""How many targets are down at once, by a sweep over the moments at which that can change.

Intervals become +1 and -1 events. A running sum over the events of each target tells when it goes
down and comes back, however its outages overlap; a running sum over these changes counts targets.
Stamps are summed within hours, and hours within a target or the fleet, so no task goes through
all events of a busy target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import cut_lineage

HOUR_LENGTH = 13


def running_sum(changes: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key and distinct stamp `ts`, its `change` and the `level`: the sum of all changes up to it."""
    keys = list(keys)
    stamps = changes.groupBy(*keys, "ts").agg(F.sum("change").alias("change")).withColumn("hour", F.substring("ts", 1, HOUR_LENGTH))
    stamps = cut_lineage(stamps)
    hours = stamps.groupBy(*keys, "hour").agg(F.sum("change").alias("in_hour"))
    earlier = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select(*keys, "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before"))
    upto = Window.partitionBy(*keys, "hour").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stamps.join(hours, [*keys, "hour"]).select(*keys, "ts", "change", (F.col("before") + F.sum("change").over(upto)).alias("level"))


def targets_down_over_time(spans: DataFrame) -> DataFrame:
    """The number of targets down from each stamp on at which it changes, up to the next one.

    `spans` (target, start_ts, end_ts) last up to, but not including, their end. Spans without a
    start or an end, or that end before they start, don't count. Output: ts, targets_down.
    """
    spans = spans.where("start_ts < end_ts")
    events = spans.select("target", F.explode(F.array(
        F.struct(F.col("start_ts").alias("ts"), F.lit(1).alias("change")), F.struct(F.col("end_ts").alias("ts"), F.lit(-1).alias("change"))
    )).alias("event")).select("target", "event.*")
    levels = running_sum(events, ["target"])
    turn = (F.col("level") > 0).cast("int") - (F.col("level") - F.col("change") > 0).cast("int")
    turns = levels.select("ts", turn.alias("change")).where("change <> 0")
    return running_sum(turns).where("change <> 0").select("ts", F.col("level").alias("targets_down"))
