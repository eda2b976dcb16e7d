"""Structured Streaming jobs: live outage detection, alerts, the down-now view, running
totals, and continuous ingest of raw monitor output.

Every job writes through `foreachBatch` into a folder with one sub-folder per micro-batch
id, overwritten if the batch is replayed after a failure, and keeps its progress and
per-target state in a checkpoint, so a restart neither loses nor repeats rows. Readers take
the latest version of each row from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.availability import availability_pct, totals_from_flags
from ..functions.text import duration_text
from ..operators.lines import probe_flags
from ..operators.periods import outages_by_period
from ..operators.reports import summary_lines
from ..operators.runs import DEFAULT_CHUNK_WIDTH, DEFAULT_MIN_FAILS, OUTAGE_COLUMNS, annotate_lines, check_min_fails, chunked_distinct
from ..operators.runs import failure_runs_from_lines, last_in_order
from ..sources.batches import ensure_table
from ..sources.ingest import LOG_SCHEMA, ingest_output, read_log, stamp_lines
from .detector import EVENT_SCHEMA, SEED_COLUMNS, STATE_SCHEMA, detector

EVENTS_READ_SCHEMA = EVENT_SCHEMA + ", batch_id long"
FLAG_SCHEMA = "target string, seq bigint, ts string, is_failure boolean, is_success boolean"
RAW_OUTPUT_SCHEMA = "target string, seq bigint, received_at timestamp_ntz, message string"


def outage_events(lines: DataFrame, min_fails: int = DEFAULT_MIN_FAILS, seed: DataFrame | None = None) -> DataFrame:
    """Detector events from a (streaming) DataFrame of log lines (target, seq, line).

    `seed` optionally gives, per target, the state at the end of its already processed log
    (see `seed_state`); a target's seed is used the first time the target is seen.
    """
    check_min_fails(min_fails)
    flags = probe_flags(lines)
    if seed is not None:
        flags = flags.join(seed, "target", "left")
    return flags.groupBy("target").applyInPandasWithState(
        detector(min_fails), EVENT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def run_events(events: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Write detector events per micro-batch (`sink/batch_id=N/kind=…`); returns the query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("kind").parquet(f"{sink}/batch_id={batch_id}")

    writer = events.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_events(spark: SparkSession, sink: str) -> DataFrame:
    """All events written so far (an empty placeholder batch keeps an idle stream readable)."""
    empty_schema = ", ".join(c for c in EVENT_SCHEMA.split(", ") if not c.startswith("kind "))
    ensure_table(spark, f"{sink}/batch_id=-1/kind=none", empty_schema)
    return spark.read.schema(EVENTS_READ_SCHEMA).parquet(sink).where(F.col("kind") != F.lit("none"))


def _latest(events: DataFrame, kind: str, keys: list, values: list) -> DataFrame:
    newest = F.max(F.struct("batch_id", "version", *values))
    rows = events.where(F.col("kind") == F.lit(kind)).groupBy(*keys).agg(newest.alias("_n"))
    return rows.select(*keys, *[F.col("_n").getField(v).alias(v) for v in values])


def latest_outages(events: DataFrame) -> DataFrame:
    """Current value of every outage the stream has reported (target, run_id, …, is_open)."""
    return _latest(events, "outage", ["target", "run_id"], ["start_ts", "end_ts", "fails", "is_open"]).select(
        *OUTAGE_COLUMNS
    )


def alerts(events: DataFrame) -> DataFrame:
    """One alert per outage: the seq and carried stamp of its `min_fails`-th lost probe."""
    return _latest(events, "alert", ["target", "run_id"], ["start_ts", "seq", "ts"]).select(
        "target", "run_id", "start_ts", F.col("seq").alias("alert_seq"), F.col("ts").alias("alert_ts")
    )


def down_now(events: DataFrame) -> DataFrame:
    """Targets whose current run is long enough and not recovered, as of the latest batch."""
    view = _latest(events, "view", ["target"], ["run_id", "start_ts", "fails", "is_open", "ts"])
    return view.where(F.col("is_open")).select(
        "target", "run_id", "start_ts", "fails", F.col("ts").alias("last_ts")
    )


def running_totals(events: DataFrame) -> DataFrame:
    """Received and lost line counts per target so far, with availability and downtime."""
    counts = _latest(events, "totals", ["target"], ["ok", "lost"]).where((F.col("ok") + F.col("lost")) > 0)
    return counts.select(
        "target", "ok", "lost", availability_pct().alias("availability_pct"),
        F.col("lost").alias("downtime_seconds"), duration_text("lost").alias("downtime"),
    )


def live_hourly_periods(events: DataFrame) -> DataFrame:
    """Hourly outage buckets of the outages reported so far; each outage counts once, at its latest size."""
    return outages_by_period(latest_outages(events), "hour")


def keep_flags(lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Store the stamp and flags of each micro-batch's lines under `sink`; returns the query.

    Views over all stored flags don't depend on how lines are dealt out over batches, in which
    order they come, or how often.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = probe_flags(lines).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stored_flags(spark: SparkSession, sink: str) -> DataFrame:
    """Flags of all lines so far (target, seq, ts, is_failure, is_success), copies included."""
    ensure_table(spark, f"{sink}/batch_id=-1", FLAG_SCHEMA)
    return spark.read.schema(FLAG_SCHEMA).parquet(sink).drop("batch_id")


def totals_so_far(flags: DataFrame) -> DataFrame:
    """Received and lost line counts per target, with availability and downtime; each line counts once."""
    return totals_from_flags(chunked_distinct(flags, DEFAULT_CHUNK_WIDTH))


def outages_so_far(flags: DataFrame) -> DataFrame:
    """The outages of all lines so far."""
    return failure_runs_from_lines(annotate_lines(flags)).where(F.col("fails") >= DEFAULT_MIN_FAILS).select(*OUTAGE_COLUMNS)


def hourly_report_so_far(flags: DataFrame) -> DataFrame:
    """The hourly summary report of all lines so far."""
    return summary_lines(outages_by_period(outages_so_far(flags), "hour"), totals_so_far(flags))


def seed_state(log_lines: DataFrame) -> DataFrame:
    """Per target, the detector state at the end of an already stored log."""
    lines = annotate_lines(probe_flags(log_lines))
    per_target = lines.groupBy("target").agg(
        F.max("seq").alias("seed_last_seq"),
        F.sum(F.col("recovery").cast("long")).alias("seed_run_id"),
        last_in_order("ts", "seq").alias("seed_ts"),
        F.sum(F.col("is_success").cast("long")).alias("seed_ok"),
        F.sum(F.col("is_failure").cast("long")).alias("seed_lost"),
    )
    runs = failure_runs_from_lines(lines).where(F.col("is_open")).select(
        "target", F.col("run_id").alias("seed_run_id"), F.col("fails").alias("seed_fails"),
        F.col("start_ts").alias("seed_start_ts"),
    )
    seeded = per_target.join(runs, ["target", "seed_run_id"], "left").withColumn(
        "seed_fails", F.coalesce(F.col("seed_fails"), F.lit(0)).cast("long")
    )
    return seeded.select("target", *SEED_COLUMNS)


def ingest_stream(
    raw: DataFrame, log_paths: list, append_to: str, echo_to: str, quarantine_to: str, checkpoint: str,
    available_now: bool = True, stamped_to: str | None = None,
):
    """Continuously stamp raw monitor output and append it to the log; returns the query.

    Each micro-batch is stamped, copies and already stored lines are dropped, and the new
    lines are appended and echoed; replays of a batch append nothing twice. With
    `stamped_to`, every stamped line of each batch is also kept there, appended or not.
    """
    spark = raw.sparkSession
    ensure_table(spark, f"{append_to.rstrip('/')}/batch=start", LOG_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stamped = ingest_output(
                batch, log_paths, append_to,
                echo_to=f"{echo_to}/batch_id={batch_id}",
                quarantine_to=f"{quarantine_to}/batch_id={batch_id}",
                mode="overwrite",
                batch=f"stream-{batch_id}",
            )
            if stamped_to:
                stamped.write.mode("overwrite").parquet(f"{stamped_to}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stamped_stream(raw: DataFrame) -> DataFrame:
    """Log lines (target, seq, line) stamped from a stream of raw monitor output."""
    return stamp_lines(raw)


def appended_lines(spark: SparkSession, append_to: str) -> DataFrame:
    return read_log(spark, [append_to])


def stamped_lines(spark: SparkSession, stamped_to: str) -> DataFrame:
    """Every line the ingest stream has stamped, each `(target, seq)` once."""
    ensure_table(spark, f"{stamped_to.rstrip('/')}/batch_id=-1", LOG_SCHEMA)
    return spark.read.parquet(stamped_to).select("target", "seq", "line").dropDuplicates(["target", "seq"])
