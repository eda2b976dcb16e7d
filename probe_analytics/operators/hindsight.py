"""What past outages tell: whether to wait, what prompted a request, and since when a line is worse."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import wall_clock
from ..sources.sinks import cut_lineage
from .lines import probe_flags
from .runs import annotate_lines
from .scan import exclusive_prefix


def outage_survival(runs: DataFrame) -> DataFrame:
    """The share of failures that go on after each number of lost probes (Kaplan-Meier).

    `runs` are failure runs at threshold one; an open run is known to have lasted so long, not to
    have ended. The last steps go over distinct run lengths, which are few however many runs
    there are. Output: lost_probes, at_risk, ended, survival.
    """
    lengths = runs.groupBy("fails").agg(F.count("*").alias("n"), F.sum((~F.col("is_open")).cast("bigint")).alias("ended"))
    longer = Window.orderBy("fails").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = Window.orderBy("fails").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = lengths.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(upto)
    return steps.select(F.col("fails").alias("lost_probes"), "at_risk", "ended", survival.alias("survival"))


def down_at_request(requests: DataFrame, outages: DataFrame, log_targets: DataFrame) -> DataFrame:
    """Whether each request's target was down when it was made, and its latest outage by then.

    Outages whose stamps are no real times take no part. The latest earlier outage is found by a
    running maximum within hours, and one over the hours of a target, so neither many requests nor
    many outages of one target meet in a join. Output: request_id, state (`down`, `up`, `no outage`
    or `no log`), run_id, start_ts, end_ts, fails.
    """
    timed = outages.withColumn("start", wall_clock("start_ts")).withColumn("end", wall_clock("end_ts"))
    timed = timed.where("start IS NOT NULL AND (end IS NOT NULL OR end_ts IS NULL)")
    outage = F.struct("start", "run_id", "start_ts", "end_ts", "fails", "end")
    events = timed.select("target", F.col("start").alias("at"), F.lit(None).cast("bigint").alias("request_id"), outage.alias("outage"))
    events = events.unionByName(requests.select("target", F.col("requested_at").alias("at"), "request_id"), allowMissingColumns=True)
    events = cut_lineage(events.withColumn("hour", F.date_trunc("hour", F.col("at").cast("timestamp_ntz"))))
    earlier = Window.partitionBy("target").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("target", "hour").agg(F.max("outage").alias("latest")).select("target", "hour", F.max("latest").over(earlier).alias("before"))
    # an outage that starts at the moment of a request counts for it
    upto = Window.partitionBy("target", "hour").orderBy("at", F.asc_nulls_first("request_id")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asked = events.withColumn("latest", F.max("outage").over(upto)).where("request_id IS NOT NULL").join(hours, ["target", "hour"])
    found = asked.select("request_id", "target", "at", F.coalesce("latest", "before").alias("outage"))
    known = log_targets.select("target", F.lit(True).alias("logged")).distinct()
    state = (
        F.when(F.col("outage").isNotNull() & (F.col("outage.end").isNull() | (F.col("outage.end") > F.col("at"))), "down")
        .when(F.col("outage").isNotNull(), "up")
        .when(F.col("logged"), "no outage")
        .otherwise("no log")
    )
    return found.join(known, "target", "left").select("request_id", state.alias("state"), "outage.run_id", "outage.start_ts", "outage.end_ts", "outage.fails")


def loss_rate_change_points(log_lines: DataFrame) -> DataFrame:
    """The point in each target's log before and after which the shares of lost probes differ most.

    Of `n` probes with `L` lost ones, that is the probe before which `k` probes with `l` lost ones
    make `|n * l - k * L|` largest, the first such one. Counts of earlier probes come from chunks of
    the log, so no task goes through all of a target. Output: target, probes, change_seq,
    change_ts, lost_pct_before, lost_pct_after.
    """
    probes = annotate_lines(probe_flags(log_lines)).where("is_failure OR is_success").select("target", "chunk", "seq", "effective_ts", F.col("is_failure").cast("bigint").alias("lost"))
    probes = cut_lineage(probes)
    chunks = probes.groupBy("target", "chunk").agg(F.count("*").alias("n"), F.sum("lost").alias("l"))
    totals = chunks.groupBy("target").agg(F.sum("n").alias("all"), F.sum("l").alias("all_lost")).where("all_lost > 0 AND all_lost < all")
    before = exclusive_prefix(chunks, "target", "chunk", sums=["n", "l"]).select("target", "chunk", "prev_n", "prev_l")
    in_chunk = Window.partitionBy("target", "chunk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = probes.select("*", F.count("lost").over(in_chunk).alias("k0"), F.coalesce(F.sum("lost").over(in_chunk), F.lit(0)).alias("l0"))
    placed = local.join(before, ["target", "chunk"]).join(totals, "target")
    placed = placed.select("target", "seq", "effective_ts", "all", "all_lost", (F.col("prev_n") + F.col("k0")).alias("k"), (F.col("prev_l") + F.col("l0")).alias("l")).where("k > 0")

    def whole(name: str):
        return F.col(name).cast("decimal(19,0)")  # products of counts can exceed 64 bits

    gap = F.abs(whole("all") * whole("l") - whole("k") * whole("all_lost"))
    best = placed.groupBy("target", "all", "all_lost").agg(F.max(F.struct(gap.alias("gap"), (-F.col("k")).alias("first"), "k", "l", "seq", "effective_ts")).alias("at"))
    return best.select(
        "target",
        F.col("all").alias("probes"),
        F.col("at.seq").alias("change_seq"),
        F.col("at.effective_ts").alias("change_ts"),
        (100 * F.col("at.l") / F.col("at.k")).alias("lost_pct_before"),
        (100 * (F.col("all_lost") - F.col("at.l")) / (F.col("all") - F.col("at.k"))).alias("lost_pct_after"),
    )
