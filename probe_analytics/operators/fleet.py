"""Fleet views over detected outages: durations, rankings, roll-ups across targets and
outages that overlap in time.

Outages are few compared with log lines, but one target or one hour may still hold a large
share of them, so every per-target or per-hour figure here is a grouped aggregate with
partial aggregation, rankings use a top-k that merges per-task candidates, and the overlap
queries join on time buckets rather than comparing every pair of outages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import seconds_between
from ..sources.sinks import cut_lineage
from .periods import UNKNOWN_PERIOD
from .scan import BLOCK_COLUMNS, deal_out_pairs, exclusive_prefix


def outage_durations(outages: DataFrame) -> DataFrame:
    """Wall-clock seconds from first lost to first answered probe; NULL if either stamp is not a real time.

    Output: target, run_id, start_ts, end_ts, fails, duration_seconds.
    """
    return outages.select(
        "target", "run_id", "start_ts", "end_ts", "fails",
        seconds_between("start_ts", "end_ts").cast("long").alias("duration_seconds"),
    )


def outage_duration_stats(durations: DataFrame) -> DataFrame:
    """Per target: outages, timed outages, mean and longest duration, lost probes."""
    return durations.groupBy("target").agg(
        F.count(F.lit(1)).alias("outages"),
        F.count("duration_seconds").alias("timed"),
        F.avg("duration_seconds").alias("mean_duration_seconds"),
        F.max("duration_seconds").alias("max_duration_seconds"),
        F.sum("fails").alias("total_fails"),
    )


def fleet_by_start(outages: DataFrame, length: int, alias: str, with_open: bool) -> DataFrame:
    """Targets down, outages and lost probes per start bucket across the fleet."""
    bucket = F.coalesce(F.substring("start_ts", 1, length), F.lit(UNKNOWN_PERIOD)).alias(alias)
    aggs = [
        F.count_distinct("target").alias("targets"),
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
    ]
    if with_open:
        aggs.append(F.sum(F.col("is_open").cast("long")).alias("open_outages"))
    return outages.groupBy(bucket).agg(*aggs)


def hour_of_day_profile(outages: DataFrame) -> DataFrame:
    """Outage starts by the hour-of-day characters of the start stamp, across all days."""
    started = outages.where(F.col("start_ts").isNotNull())
    return started.groupBy(F.substring("start_ts", 12, 2).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("outages"),
        F.sum("fails").alias("total_fails"),
        F.count_distinct("target").alias("targets"),
    )


def top_ranked(rows: DataFrame, order: list, k: int, columns: list) -> DataFrame:
    """The first `k` rows in `order` (a total order), with `rank` 1..k.

    `orderBy().limit()` plans as a per-task top-k merged once, so only k rows per task move.
    """
    top = rows.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("rank", *columns)


def longest_outage_per_target(outages: DataFrame) -> DataFrame:
    """Per target: its outage with the most lost probes (smallest run_id on ties) and its outage count."""
    best = F.max(
        F.struct(
            F.col("fails"), (-F.col("run_id")).alias("neg_run"), "run_id", "start_ts", "end_ts", "is_open"
        )
    )
    agg = outages.groupBy("target").agg(best.alias("best"), F.count(F.lit(1)).alias("outages"))
    return agg.select(
        "target",
        F.col("best.run_id").alias("run_id"),
        F.col("best.start_ts").alias("start_ts"),
        F.col("best.end_ts").alias("end_ts"),
        F.col("best.fails").alias("fails"),
        F.col("best.is_open").alias("is_open"),
        "outages",
    )


def closed_intervals(outages: DataFrame) -> DataFrame:
    """Outages with both stamps, start not after end (text order), with hour-prefix bucket ids.

    Bucket ids number the distinct 13-character prefixes of all starts and ends in text
    order. Prefixes keep text order, so every outage covers a contiguous id range, and two
    outages that overlap both cover the bucket of the later start. The id table holds one
    row per distinct hour prefix, which grows with the time span, not with the data.
    """
    nodes = cut_lineage(outages.where(
        F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull() & (F.col("start_ts") <= F.col("end_ts"))
    ).select("target", "run_id", "start_ts", "end_ts"))
    prefixes = (
        nodes.select(F.substring("start_ts", 1, 13).alias("prefix"))
        .union(nodes.select(F.substring("end_ts", 1, 13).alias("prefix")))
        .distinct()
    )
    ids = prefixes.withColumn("bucket", F.row_number().over(Window.orderBy("prefix")).cast("long"))
    start_ids = ids.select(F.col("prefix").alias("_sp"), F.col("bucket").alias("first_bucket"))
    end_ids = ids.select(F.col("prefix").alias("_ep"), F.col("bucket").alias("last_bucket"))
    return cut_lineage(
        nodes.withColumn("_sp", F.substring("start_ts", 1, 13))
        .withColumn("_ep", F.substring("end_ts", 1, 13))
        .join(start_ids, "_sp")
        .join(end_ids, "_ep")
        .drop("_sp", "_ep")
    )


def co_outage_pairs(outages: DataFrame) -> DataFrame:
    """Pairs of targets with overlapping outages: overlap count and earliest overlap start.

    Two closed intervals overlap exactly when one starts inside the other. Each outage is
    repeated once per hour bucket it covers and meets only the outages that start in those
    buckets, so the join produces the overlapping pairs and, at the edges of an outage, few
    others; a pair with equal starts is taken in one order only, so it counts once. When much of
    the fleet is down in the same hour, its pairs are shared out among many tasks.
    Output: target_a, target_b, overlaps, first_overlap.
    """
    nodes = closed_intervals(outages)
    covering = nodes.select(
        F.col("target").alias("a_target"), F.col("run_id").alias("a_run"),
        F.col("start_ts").alias("a_start"), F.col("end_ts").alias("a_end"),
        F.explode(F.sequence("first_bucket", "last_bucket")).alias("bucket"),
    )
    starting = nodes.select(
        F.col("target").alias("b_target"), F.col("run_id").alias("b_run"),
        F.col("start_ts").alias("b_start"), F.col("first_bucket").alias("bucket"),
    )
    later = (F.col("a_start") < F.col("b_start")) | (
        (F.col("a_start") == F.col("b_start")) & (F.col("a_target") < F.col("b_target"))
    )
    covering, starting, tasks = deal_out_pairs(covering, starting, "bucket")
    block = ["bucket", *BLOCK_COLUMNS]
    pairs = covering.join(starting, block).where(
        (F.col("a_target") != F.col("b_target")) & (F.col("b_start") <= F.col("a_end")) & later
    )
    # counted within each block first, which needs no shuffle
    in_block = pairs.groupBy(
        *block, F.least("a_target", "b_target").alias("target_a"), F.greatest("a_target", "b_target").alias("target_b")
    ).agg(
        F.count(F.lit(1)).alias("overlaps"),
        F.min("b_start").alias("first_overlap"),
    )
    return in_block.repartition(tasks, "target_a", "target_b").groupBy("target_a", "target_b").agg(
        F.sum("overlaps").alias("overlaps"),
        F.min("first_overlap").alias("first_overlap"),
    )


def incident_clusters(outages: DataFrame) -> DataFrame:
    """Connected groups of overlapping outages (touching counts), across all targets.

    Intervals on a line are connected exactly when they merge into one segment, so in start
    order a new incident begins where a start lies beyond every earlier end. Outages that
    start at the same stamp always share that point, so the scan runs over distinct start
    stamps (at most one per second of the time span, each with the latest end among its
    outages), in hour buckets carried across with the same prefix scan as run detection.
    However many outages start together, no task holds more than one hour of start stamps.
    Output: target, run_id, incident_start, incident_end, incident_outages, incident_targets.
    """
    nodes = closed_intervals(outages).select("target", "run_id", "start_ts", "end_ts", "first_bucket")
    starts = nodes.groupBy("start_ts", "first_bucket").agg(F.max("end_ts").alias("latest_end"))
    order = Window.partitionBy("first_bucket").orderBy("start_ts")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    local = starts.withColumn("_local_end", F.max("latest_end").over(before))
    ends = starts.groupBy(F.lit(0).alias("_all"), "first_bucket").agg(F.max("latest_end").alias("bucket_end"))
    carried = exclusive_prefix(ends, "_all", "first_bucket", maxes=["bucket_end"]).select(
        "first_bucket", "prev_bucket_end"
    )
    flagged = cut_lineage(
        local.join(carried, "first_bucket")
        .withColumn("_reach", F.greatest("_local_end", "prev_bucket_end"))
        .withColumn("_new", (F.col("_reach").isNull() | (F.col("start_ts") > F.col("_reach"))).cast("long"))
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = flagged.withColumn("_local_new", F.sum("_new").over(upto))
    news = flagged.groupBy(F.lit(0).alias("_all"), "first_bucket").agg(F.sum("_new").alias("bucket_new"))
    carried_new = exclusive_prefix(news, "_all", "first_bucket", sums=["bucket_new"]).select(
        "first_bucket", "prev_bucket_new"
    )
    labels = counted.join(carried_new, "first_bucket").select(
        "start_ts", (F.col("prev_bucket_new") + F.col("_local_new")).alias("incident")
    )
    labelled = nodes.join(labels, "start_ts")
    incidents = labelled.groupBy("incident").agg(
        F.min("start_ts").alias("incident_start"),
        F.max("end_ts").alias("incident_end"),
        F.count(F.lit(1)).alias("incident_outages"),
        F.count_distinct("target").alias("incident_targets"),
    )
    return labelled.join(incidents, "incident").select(
        "target", "run_id", "incident_start", "incident_end", "incident_outages", "incident_targets"
    )


def time_between_outages(outages: DataFrame) -> DataFrame:
    """Per outage: the start of the same target's previous outage and the seconds since it.

    The previous outage is the one with the next smaller run_id; the lookup is the chunked
    prefix scan, so a target with very many outages is still spread over many tasks.
    Seconds are NULL when either start is NULL or not a real calendar time.
    Output: target, run_id, start_ts, prev_start_ts, seconds_since_prev.
    """
    return _previous_start(cut_lineage(outages.select("target", "run_id", "start_ts")))


def _previous_start(outages: DataFrame) -> DataFrame:
    # The previous outage's start may be NULL, which "last non-NULL" would skip, so the
    # scan carries the previous run_id (never NULL) and the start is joined back by key.
    keyed = outages.select("target", "run_id", F.col("run_id").alias("_rid"))
    carried = exclusive_prefix(keyed, "target", "run_id", lasts=["_rid"]).select(
        "target", "run_id", F.col("prev__rid").alias("prev_run_id")
    )
    starts = outages.select("target", F.col("run_id").alias("prev_run_id"), F.col("start_ts").alias("prev_start_ts"))
    joined = (
        outages.select("target", "run_id", "start_ts")
        .join(carried, ["target", "run_id"])
        .join(starts, ["target", "prev_run_id"], "left")
    )
    return joined.select(
        "target", "run_id", "start_ts", "prev_start_ts",
        seconds_between("prev_start_ts", "start_ts").cast("long").alias("seconds_since_prev"),
    )
