"""Live outage tables: after every micro-batch of log lines they are right for all lines so far.

A folder holds the distinct lines' flags with an index (see `sources.batches`), each target's end
state, and what every batch changed: outages, alerts and lost-probe counts by phrase. A batch
continues detection from the end state of the batch before, so its cost follows its own lines.
Targets that get a line older than their end state are detected anew from their stored flags,
since such a line can join, split or renumber runs; copies of stored lines change nothing. So the
tables don't depend on the order of lines or on how they are dealt out over batches.

Everything that a batch writes bears its number, and the state comes last. A batch that is repeated
after a failure replaces what it wrote before, and readers look no further than the last state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import patterns as P
from ..operators.lines import probe_flags
from ..operators.periods import outages_by_period
from ..operators.quality import PHRASE_COLUMNS, phrase_flags
from ..operators.runs import (
    DEFAULT_MIN_FAILS,
    OUTAGE_COLUMNS,
    STATE_COLUMNS,
    alerts_in_continuation,
    check_min_fails,
    chunked_distinct,
    continue_lines,
    outages_in_continuation,
)
from ..sources.batches import ensure_table, files_of, not_stored, path_exists, read_ranges, write_batch
from ..sources.sinks import cut_lineage

FLAG_SCHEMA = "target string, seq bigint, ts string, is_failure boolean, is_success boolean"
TABLES = {
    "state": "target string, last_seq bigint, run_id bigint, last_ts string, open_fails bigint, open_start_ts string, ok bigint, lost bigint",
    "outages": "target string, run_id bigint, start_ts string, end_ts string, fails bigint, is_open boolean",
    "alerts": "target string, run_id bigint, start_ts string, alert_seq bigint, alert_ts string, raised boolean",
    "redone": "target string",
    "phrases": "target string, " + ", ".join(f"{c} bigint" for c in PHRASE_COLUMNS),
}
ALERT_COLUMNS = ["target", "run_id", "start_ts", "alert_seq", "alert_ts"]
#: The version of what was known before a stream's first batch (number 0).
HISTORY = -1


def _put(rows: DataFrame, folder: str, table: str, version: int) -> None:
    rows.write.mode("overwrite").parquet(f"{folder}/{table}/version={version}")


def _changes(spark: SparkSession, folder: str, table: str, upto: int) -> DataFrame:
    """What all batches up to a version wrote to a table, with their `version`."""
    ensure_table(spark, f"{folder}/{table}/version={HISTORY - 1}", TABLES[table])
    return spark.read.schema(TABLES[table] + ", version int").parquet(f"{folder}/{table}").where(F.col("version") <= upto)


def _version(spark: SparkSession, folder: str, table: str, version: int) -> DataFrame:
    """A table as one version left it; empty if there is no such version."""
    path = f"{folder}/{table}/version={version}"
    if path_exists(spark, path):
        return spark.read.schema(TABLES[table]).parquet(path)
    return spark.createDataFrame([], TABLES[table])


def last_version(spark: SparkSession, folder: str, table: str = "state") -> int:
    """The number of the last batch that wrote its whole `table`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}/version=*/_SUCCESS")
    done = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(hadoop_path) or []
    return max((int(f.getPath().getParent().getName().split("=")[1]) for f in done), default=HISTORY - 1)


def update_outages(flags: DataFrame, folder: str, version: int, min_fails: int = DEFAULT_MIN_FAILS) -> None:
    """Bring the outage tables in `folder` up to date with a batch of lines (see `probe_flags`).

    Versions follow one another; HISTORY is for lines that were logged before the first batch.
    """
    check_min_fails(min_fails)
    spark, name = flags.sparkSession, str(version)
    store = f"{folder}/flags"
    known = read_ranges(spark, store, but=name)
    fresh = write_batch(not_stored(chunked_distinct(flags).drop("chunk"), known), store, name)
    state = _version(spark, folder, "state", version - 1)
    late = cut_lineage(fresh.join(state.select("target", "last_seq"), "target").where("seq <= last_seq").select("target").distinct())
    lines = cut_lineage(continue_lines(fresh.join(late, "target", "left_anti"), state))
    outages, after = outages_in_continuation(lines, state, min_fails)
    alerts = alerts_in_continuation(lines, state, min_fails).withColumn("raised", F.lit(True))
    if not late.isEmpty():
        files = files_of(read_ranges(spark, store).join(late, "target", "left_semi"))
        flagged = spark.read.schema(FLAG_SCHEMA).parquet(*files).join(late, "target", "left_semi")
        unseen = spark.createDataFrame([], TABLES["state"])
        again = cut_lineage(continue_lines(flagged, unseen))
        redone, redone_state = outages_in_continuation(again, unseen, min_fails)
        outages = outages.unionByName(redone)
        after = after.join(late, "target", "left_anti").unionByName(redone_state)
        before = _changes(spark, folder, "alerts", version - 1).where("raised").select("target", "alert_seq", F.lit(True).alias("known"))
        found = alerts_in_continuation(again, unseen, min_fails).join(before, ["target", "alert_seq"], "left")
        alerts = alerts.unionByName(found.select(*ALERT_COLUMNS, F.col("known").isNull().alias("raised")))
    _put(late, folder, "redone", version)
    _put(outages.select(*OUTAGE_COLUMNS), folder, "outages", version)
    _put(alerts, folder, "alerts", version)
    _put(after.select(*STATE_COLUMNS), folder, "state", version)


def _current(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The latest row of each run, without runs from before their target was detected anew."""
    upto = last_version(spark, folder)
    changes = _changes(spark, folder, table, upto)
    values = [c for c in changes.columns if c not in ("target", "run_id", "version")]
    latest = changes.groupBy("target", "run_id").agg(F.max("version").alias("version"), *[F.max_by(c, "version").alias(c) for c in values])
    anew = _changes(spark, folder, "redone", upto).groupBy("target").agg(F.max("version").alias("since"))
    return latest.join(anew, "target", "left").where("since IS NULL OR version >= since")


def outages_now(spark: SparkSession, folder: str) -> DataFrame:
    """All outages of the lines so far, open ones included."""
    return _current(spark, folder, "outages").select(*OUTAGE_COLUMNS)


def alerts_now(spark: SparkSession, folder: str) -> DataFrame:
    """The alert of each outage so far: the line of its last lost probe before it counted as one."""
    return _current(spark, folder, "alerts").select(*ALERT_COLUMNS)


def alerts_raised(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The alerts that a batch was the first to raise; each line raises one alert at most, ever."""
    return _version(spark, folder, "alerts", version).where("raised").select(*ALERT_COLUMNS)


def down_now(spark: SparkSession, folder: str, min_fails: int = DEFAULT_MIN_FAILS) -> DataFrame:
    """Targets whose latest run is long enough and not recovered."""
    state = _version(spark, folder, "state", last_version(spark, folder))
    return state.where(F.col("open_fails") >= min_fails).select(
        "target", "run_id", F.col("open_start_ts").alias("start_ts"), F.col("open_fails").alias("fails"), "last_ts"
    )


def hourly_now(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly outage buckets of the lines so far."""
    return outages_by_period(outages_now(spark, folder), "hour")


def update_phrases(lines: DataFrame, folder: str, version: int) -> None:
    """Add a batch of log lines to the counts of lost probes by failure phrase.

    Only the positions of lines with a lost probe are kept, to know a repeated delivery by.
    """
    spark, name = lines.sparkSession, str(version)
    store = f"{folder}/lost"
    lost = phrase_flags(lines.where(F.col("target").isNotNull() & P.is_failure("line"))).distinct()
    fresh = write_batch(not_stored(lost, read_ranges(spark, store, but=name)), store, name)
    counts = fresh.groupBy("target").agg(*[F.sum(F.col(c).cast("bigint")).alias(c) for c in PHRASE_COLUMNS])
    total = _version(spark, folder, "phrases", version - 1).unionByName(counts).groupBy("target")
    _put(total.agg(*[F.sum(c).alias(c) for c in PHRASE_COLUMNS]), folder, "phrases", version)


def phrases_now(spark: SparkSession, folder: str) -> DataFrame:
    """Per target, the lost probes of all lines so far, broken down by failure phrase."""
    return _version(spark, folder, "phrases", last_version(spark, folder, "phrases"))


def follow(lines: DataFrame, update: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True):
    """Run `update(batch, number)` for each micro-batch of a stream; returns the running query."""
    writer = lines.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def follow_outages(lines: DataFrame, folder: str, min_fails: int = DEFAULT_MIN_FAILS, available_now: bool = True):
    """Keep the outage tables in `folder` current with a stream of log lines (target, seq, line)."""
    check_min_fails(min_fails)
    return follow(lines, lambda batch, n: update_outages(probe_flags(batch), folder, n, min_fails), f"{folder}/checkpoint", available_now)


def follow_phrases(lines: DataFrame, folder: str, available_now: bool = True):
    """Keep the counts by failure phrase in `folder` current with a stream of log lines."""
    return follow(lines, lambda batch, n: update_phrases(batch, folder, n), f"{folder}/checkpoint", available_now)
