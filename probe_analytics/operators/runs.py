"""Forward-filled stamps, run numbering and outage detection (gaps and islands).

Definitions, per target in `seq` order:

* A *recovery* is a line that reports a received probe and no lost probe.
* `run_id` of a line is the number of recoveries strictly before it, so a recovery
  belongs to the run it closes.
* `effective_ts` is the stamp of the latest stamped line at or before the line.
* An *outage* is a run with at least `min_fails` failure lines. It starts at the
  `effective_ts` of its first failure and ends at the `effective_ts` of its recovery;
  a run with no recovery is still open.

Only a recovery ends a run: time gaps, banners and stamps going backwards do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lines import probe_flags
from .scan import DEFAULT_BLOCK_WIDTH, DEFAULT_CHUNK_WIDTH, bucket_of, deal_out, exclusive_prefix, last_in_order

DEFAULT_MIN_FAILS = 3

OUTAGE_COLUMNS = ["target", "run_id", "start_ts", "end_ts", "fails", "is_open"]


def check_min_fails(min_fails: int) -> int:
    """The threshold must be a positive whole number of lost probes."""
    if isinstance(min_fails, bool) or not isinstance(min_fails, int) or min_fails < 1:
        raise ValueError(f"min_fails must be a whole number of at least 1, got {min_fails!r}")
    return min_fails


def chunked_distinct(flags: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Distinct flag rows, hash-partitioned by `(target, chunk)`.

    Copies of a line are identical rows, so a plain distinct removes them; grouping on every
    column lets Spark use a hash aggregate inside the partitions. Operators that start from
    this same plan share its single shuffle when they run in one query.
    """
    placed = flags.withColumn("chunk", bucket_of("seq", chunk_width))
    # the filter stands here, so that all branches have it and share the shuffle
    return deal_out(placed, "target", "chunk").where(F.col("target").isNotNull()).distinct()


def annotate_lines(
    flags: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Distinct lines with `effective_ts`, `run_id` and the `recovery` and `closes_run` flags.

    Input: target, seq, ts, is_failure, is_success and any further per-line columns (copies
    of a `(target, seq)` allowed). Output adds: recovery, prior_ts (stamp of the latest
    stamped line strictly before), effective_ts, run_id, prior_kind (whether the latest
    earlier failure-or-recovery line was a failure; NULL when there is none), closes_run (a
    recovery whose run holds at least one failure), chunk.

    One shuffle by `(target, chunk)` removes copies and feeds the per-chunk window; only
    the small per-chunk summary is shuffled by target.
    """
    return annotate_distinct(chunked_distinct(flags, chunk_width), block_width)


def annotate_distinct(distinct_flags: DataFrame, block_width: int = DEFAULT_BLOCK_WIDTH) -> DataFrame:
    """As `annotate_lines`, from the result of `chunked_distinct`."""
    rows = (
        distinct_flags.withColumn("recovery", F.col("is_success") & ~F.col("is_failure"))
        # failure -> true, recovery -> false, any other line -> NULL
        .withColumn("kind", F.when(F.col("is_failure"), F.lit(True)).when(F.col("recovery"), F.lit(False)))
    )
    summary = rows.groupBy("target", "chunk").agg(
        F.sum(F.col("recovery").cast("long")).alias("runs"),
        last_in_order("ts", "seq").alias("last_ts"),
        last_in_order("kind", "seq").alias("last_kind"),
    )
    in_chunk = Window.partitionBy("target", "chunk").orderBy("seq")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = rows.select(
        "*",
        F.coalesce(F.sum(F.col("recovery").cast("long")).over(before), F.lit(0)).alias("local_runs"),
        F.last("ts", ignorenulls=True).over(upto).alias("local_ts"),
        F.last("ts", ignorenulls=True).over(before).alias("local_prior_ts"),
        F.last("kind", ignorenulls=True).over(before).alias("local_kind"),
    )
    carried = exclusive_prefix(
        summary, "target", "chunk", sums=["runs"], lasts=["last_ts", "last_kind"], block_width=block_width
    ).select("target", "chunk", "prev_runs", "prev_last_ts", "prev_last_kind")
    # the sum stays in use even where only the latest stamps are: otherwise Spark drops `distinct`
    # from the summary's branch alone, and reads and shuffles the log a second time
    joined = local.join(carried.where(F.col("prev_runs") >= 0), ["target", "chunk"], "inner")
    extra = [c for c in distinct_flags.columns if c not in ("target", "seq", "chunk", "ts", "is_failure", "is_success")]
    return joined.select(
        "target",
        "seq",
        "chunk",
        "ts",
        "is_failure",
        "is_success",
        *extra,
        "recovery",
        F.coalesce("local_prior_ts", "prev_last_ts").alias("prior_ts"),
        F.coalesce("local_ts", "prev_last_ts").alias("effective_ts"),
        (F.col("prev_runs") + F.col("local_runs")).alias("run_id"),
        F.coalesce("local_kind", "prev_last_kind").alias("prior_kind"),
        (F.col("recovery") & F.coalesce("local_kind", "prev_last_kind")).alias("closes_run"),
    )


def fill_timestamps(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Every distinct line with the latest stamp seen at or before it in its target's log.

    Output: target, seq, ts, effective_ts, status.
    """
    lines = annotate_lines(probe_flags(log_lines), chunk_width, block_width)
    return lines.select(
        "target",
        "seq",
        "ts",
        "effective_ts",
        F.when(F.col("is_failure"), F.lit("failure"))
        .when(F.col("is_success"), F.lit("success"))
        .otherwise(F.lit("other"))
        .alias("status"),
    )


def failure_runs_from_lines(annotated: DataFrame) -> DataFrame:
    """Aggregate annotated lines into runs that hold at least one failure.

    Only failure lines and the recoveries that close such runs are kept before the
    aggregation, so runs of plain replies never reach the shuffle. Partial aggregation
    combines the pieces of a long run inside each task first.
    Output: target, run_id, start_ts, end_ts, fails, is_open, first_seq, end_seq.
    """
    kept = annotated.where(F.col("is_failure") | F.col("closes_run"))
    first_failure = F.min(F.when(F.col("is_failure"), F.struct("seq", "effective_ts")))
    return kept.groupBy("target", "run_id").agg(
        F.sum(F.col("is_failure").cast("long")).alias("fails"),
        first_failure.getField("effective_ts").alias("start_ts"),
        first_failure.getField("seq").alias("first_seq"),
        F.max(F.when(F.col("recovery"), F.col("effective_ts"))).alias("end_ts"),
        F.max(F.when(F.col("recovery"), F.col("seq"))).alias("end_seq"),
    ).select(
        "target",
        "run_id",
        "start_ts",
        "end_ts",
        "fails",
        F.col("end_seq").isNull().alias("is_open"),
        "first_seq",
        "end_seq",
    )


def failure_runs(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Every run of a target's log that holds at least one failure line (threshold one)."""
    return failure_runs_from_lines(annotate_lines(probe_flags(log_lines), chunk_width, block_width))


def detect_outages(
    log_lines: DataFrame,
    min_fails: int = DEFAULT_MIN_FAILS,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Outages of every target: runs with at least `min_fails` failure lines.

    Output: target, run_id, start_ts, end_ts, fails, is_open.
    """
    check_min_fails(min_fails)
    runs = failure_runs(log_lines, chunk_width, block_width)
    return runs.where(F.col("fails") >= F.lit(min_fails)).select(*OUTAGE_COLUMNS)


STATE_COLUMNS = ["target", "last_seq", "run_id", "last_ts", "open_fails", "open_start_ts", "ok", "lost"]


def end_state(annotated: DataFrame) -> DataFrame:
    """Per target, what detection needs to continue after the last line of `annotated`.

    last_seq, run_id of the current (unfinished) run, last_ts (the carried stamp), the lost
    count and start of the current run, and received and lost line counts.
    """
    per_target = annotated.groupBy("target").agg(
        F.max("seq").alias("last_seq"),
        F.sum(F.col("recovery").cast("long")).alias("run_id"),
        last_in_order("ts", "seq").alias("last_ts"),
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
    )
    open_runs = failure_runs_from_lines(annotated).where(F.col("is_open")).select(
        "target", "run_id", F.col("fails").alias("open_fails"), F.col("start_ts").alias("open_start_ts")
    )
    state = per_target.join(open_runs, ["target", "run_id"], "left")
    return state.select(
        "target", "last_seq", "run_id", "last_ts",
        F.coalesce(F.col("open_fails"), F.lit(0)).cast("long").alias("open_fails"),
        "open_start_ts", "ok", "lost",
    )


def _state_before(state: DataFrame) -> DataFrame:
    return state.select(
        "target", F.col("run_id").alias("_run0"), F.col("last_ts").alias("_ts0"),
        F.col("open_fails").alias("_fails0"), F.col("open_start_ts").alias("_start0"),
    )


def continue_lines(
    new_flags: DataFrame,
    state: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> DataFrame:
    """Annotate lines that follow already processed logs, from their end state only.

    `new_flags` are flag rows of new lines (target, seq, ts, is_failure, is_success); lines at
    or below a target's `last_seq` are ignored. Run numbers continue from the state, and the
    carried stamp fills lines before the first new stamp.
    """
    seen = state.select("target", F.col("last_seq").alias("_seen"))
    fresh = new_flags.join(seen, "target", "left").where(
        F.col("_seen").isNull() | (F.col("seq") > F.col("_seen"))
    ).drop("_seen")
    lines = annotate_lines(fresh, chunk_width, block_width)
    return lines.join(_state_before(state), "target", "left").select(
        "target", "seq", "ts", "is_failure", "is_success", "recovery",
        (F.coalesce(F.col("_run0"), F.lit(0)) + F.col("run_id")).alias("run_id"),
        F.coalesce(F.col("effective_ts"), F.col("_ts0")).alias("effective_ts"),
        (F.col("recovery") & F.coalesce(F.col("prior_kind"), F.coalesce(F.col("_fails0"), F.lit(0)) > 0)).alias(
            "closes_run"
        ),
    )


def continue_detection(
    new_flags: DataFrame,
    state: DataFrame,
    min_fails: int = DEFAULT_MIN_FAILS,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Detect outages in lines that follow already processed logs (see `continue_lines`).

    The unfinished run of the state is extended (or closed) by the new lines. Cost grows with the
    new lines, not the history. Returns (outages that are new or changed, the new end state).
    """
    return outages_in_continuation(continue_lines(new_flags, state, chunk_width, block_width), state, min_fails)


def outages_in_continuation(
    lines: DataFrame, state: DataFrame, min_fails: int = DEFAULT_MIN_FAILS
) -> tuple[DataFrame, DataFrame]:
    """As `continue_detection`, from the result of `continue_lines`."""
    check_min_fails(min_fails)
    prior = _state_before(state)
    pieces = failure_runs_from_lines(lines)
    merged = pieces.join(prior, (pieces["target"] == prior["target"]) & (pieces["run_id"] == prior["_run0"]), "left")
    continues = F.col("_run0").isNotNull() & (F.col("_fails0") > 0)
    runs_now = merged.select(
        pieces["target"], pieces["run_id"],
        F.when(continues, F.col("_start0")).otherwise(F.col("start_ts")).alias("start_ts"),
        "end_ts",
        (F.col("fails") + F.when(continues, F.col("_fails0")).otherwise(F.lit(0))).alias("fails"),
        "is_open",
    )
    changes = runs_now.where(F.col("fails") >= F.lit(min_fails))

    per_target = lines.groupBy("target").agg(
        F.max("seq").alias("last_seq"),
        F.sum(F.col("recovery").cast("long")).alias("_rec"),
        last_in_order("ts", "seq").alias("_last_new_ts"),
        F.sum(F.col("is_success").cast("long")).alias("_ok"),
        F.sum(F.col("is_failure").cast("long")).alias("_lost"),
    )
    open_now = runs_now.where(F.col("is_open")).select(
        "target", F.col("run_id").alias("_open_run"), F.col("fails").alias("_open_fails"),
        F.col("start_ts").alias("_open_start"),
    )
    earlier = state.select("target", F.col("ok").alias("_ok0"), F.col("lost").alias("_lost0"))
    current = (
        per_target.join(prior, "target", "left")
        .join(earlier, "target", "left")
        .withColumn("run_id", F.coalesce(F.col("_run0"), F.lit(0)) + F.col("_rec"))
        .join(open_now, "target", "left")
    )
    unchanged_run = F.col("run_id") == F.col("_run0")
    has_open = F.col("_open_run") == F.col("run_id")
    grown = current.select(
        "target",
        "last_seq",
        "run_id",
        F.coalesce(F.col("_last_new_ts"), F.col("_ts0")).alias("last_ts"),
        F.when(has_open, F.col("_open_fails")).when(unchanged_run, F.col("_fails0")).otherwise(F.lit(0))
        .cast("long").alias("open_fails"),
        F.when(has_open, F.col("_open_start")).when(unchanged_run, F.col("_start0")).alias("open_start_ts"),
        (F.coalesce(F.col("_ok0"), F.lit(0)) + F.col("_ok")).alias("ok"),
        (F.coalesce(F.col("_lost0"), F.lit(0)) + F.col("_lost")).alias("lost"),
    )
    untouched = state.join(per_target.select("target"), "target", "left_anti").select(*STATE_COLUMNS)
    return changes, untouched.unionByName(grown.select(*STATE_COLUMNS))


def alerts_in_continuation(lines: DataFrame, state: DataFrame, min_fails: int = DEFAULT_MIN_FAILS) -> DataFrame:
    """Runs that became outages within `lines` (from `continue_lines`), at the line that made them one.

    Output: target, run_id, start_ts, alert_seq, alert_ts. Each task passes on the first
    `min_fails` lost probes of a run at most, however long the run is.
    """
    check_min_fails(min_fails)
    in_run = Window.partitionBy("target", "run_id").orderBy("seq")
    lost = lines.where("is_failure").select("target", "run_id", "seq", "effective_ts", F.row_number().over(in_run).alias("nth"))
    prior = state.where("open_fails > 0").select("target", "run_id", "open_fails", "open_start_ts")
    first = lost.where(F.col("nth") <= min_fails).join(prior, ["target", "run_id"], "left")
    alerting = F.col("nth") + F.coalesce("open_fails", F.lit(0)) == min_fails
    found = first.groupBy("target", "run_id").agg(
        F.max("open_fails").alias("open_fails"),
        F.max("open_start_ts").alias("open_start_ts"),
        F.max(F.when(F.col("nth") == 1, F.col("effective_ts"))).alias("first_ts"),
        F.max(F.when(alerting, F.col("seq"))).alias("alert_seq"),
        F.max(F.when(alerting, F.col("effective_ts"))).alias("alert_ts"),
    )
    start = F.when(F.col("open_fails").isNotNull(), F.col("open_start_ts")).otherwise(F.col("first_ts"))
    return found.where("alert_seq IS NOT NULL").select("target", "run_id", start.alias("start_ts"), "alert_seq", "alert_ts")


LINE_COUNT_COLUMNS = ["lines", "ok", "lost", "recoveries", "first_seq", "last_seq", "first_ts", "last_ts"]


def runs_and_line_counts(
    log_lines: DataFrame,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
) -> tuple[DataFrame, DataFrame]:
    """Failure runs and per-target line counts from one scan and one shuffle of the log.

    Both come out of a single plan (their branches share the shuffle of distinct lines),
    which is computed once and checkpointed, since reports and state need both. Returns
    (runs: target, run_id, start_ts, end_ts, fails, is_open, first_seq, end_seq;
    counts: target, lines, ok, lost, recoveries, first_seq, last_seq, first_ts, last_ts).
    """
    from ..sources.sinks import cut_lineage

    rows = chunked_distinct(probe_flags(log_lines), chunk_width)
    runs = failure_runs_from_lines(annotate_distinct(rows, block_width))
    counts = rows.groupBy("target").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("is_success").cast("long")).alias("ok"),
        F.sum(F.col("is_failure").cast("long")).alias("lost"),
        F.sum((F.col("is_success") & ~F.col("is_failure")).cast("long")).alias("recoveries"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min(F.when(F.col("ts").isNotNull(), F.struct("seq", "ts"))).getField("ts").alias("first_ts"),
        last_in_order("ts", "seq").alias("last_ts"),
    )
    both = cut_lineage(
        runs.withColumn("_part", F.lit("run")).unionByName(
            counts.withColumn("_part", F.lit("count")), allowMissingColumns=True
        )
    )
    run_part = both.where(F.col("_part") == "run").select(
        "target", "run_id", "start_ts", "end_ts", "fails", "is_open", "first_seq", "end_seq"
    )
    count_part = both.where(F.col("_part") == "count").select("target", *LINE_COUNT_COLUMNS)
    return run_part, count_part


def state_from(runs: DataFrame, counts: DataFrame) -> DataFrame:
    """End state per target (see `end_state`) from `runs_and_line_counts` output."""
    open_runs = runs.where(F.col("is_open")).select(
        "target", "run_id", F.col("fails").alias("open_fails"), F.col("start_ts").alias("open_start_ts")
    )
    state = counts.select(
        "target", "last_seq", F.col("recoveries").alias("run_id"), "last_ts", "ok", "lost"
    ).join(open_runs, ["target", "run_id"], "left")
    return state.select(
        "target", "last_seq", "run_id", "last_ts",
        F.coalesce(F.col("open_fails"), F.lit(0)).cast("long").alias("open_fails"),
        "open_start_ts", "ok", "lost",
    )
