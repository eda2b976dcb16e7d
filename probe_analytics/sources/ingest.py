"""The monitor's ingest step: stamp raw ping output with its arrival time and append it to
the log, echoing the same lines to a second output and setting aside unusable rows.

A stamped line is `[YYYY-MM-DD HH:MM:SS] ` + the message less one trailing '\\n'. The stamp
is the stored wall clock of `received_at` (a TIMESTAMP_NTZ) written by a cast, which never
goes through the session time zone; fractions of a second are dropped.

Appends are idempotent: a `(target, seq)` already in the log is never written again, so a
rerun after a failure appends nothing twice.
"""

from __future__ import annotations

import uuid
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .batches import ensure_table, not_stored, path_exists, read_ranges, write_ranges

LOG_COLUMNS = ["target", "seq", "line"]


def usable(raw: DataFrame):
    """Rows that can be stamped: both an arrival time and a message."""
    return F.col("received_at").isNotNull() & F.col("message").isNotNull()


def stamp_lines(raw: DataFrame) -> DataFrame:
    """Stamped lines of usable raw rows (copies of a `(target, seq)` kept as they come)."""
    stamp = F.substring(F.col("received_at").cast("string"), 1, 19)
    message = F.regexp_replace(F.col("message"), r"\n\z", "")
    return raw.where(usable(raw)).select(
        "target", "seq", F.concat(F.lit("["), stamp, F.lit("] "), message).alias("line")
    )


def quarantined(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot be stamped, with the reason."""
    reason = F.when(F.col("received_at").isNull(), F.lit("no_received_at")).otherwise(F.lit("no_message"))
    return raw.where(~usable(raw)).withColumn("reason", reason)


LOG_SCHEMA = "target string, seq bigint, line string"


def read_log(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """A log stored in several Parquet locations (the original table and appended batches)."""
    parts = [spark.read.schema(LOG_SCHEMA).parquet(p).select(*LOG_COLUMNS) for p in paths]
    return reduce(DataFrame.unionByName, parts)


def log_ranges(spark: SparkSession, log_paths: Sequence[str], append_to: str, but: str) -> DataFrame:
    """What each file of the log holds (see `batches`), without the appended batch `but`.

    Tables in `log_paths` are indexed when they are first asked for; they don't change afterwards.
    """
    folder = index_folder(append_to)
    for path in log_paths:
        name = f"stored-{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}"
        if not path_exists(spark, f"{folder}/ranges/batch={name}/_SUCCESS"):
            write_ranges(spark, path, folder, name)
    return read_ranges(spark, folder, but)


def index_folder(append_to: str) -> str:
    """Where the index of a log's batches lies: beside them, so that it isn't read as a part of the log."""
    return f"{append_to.rstrip('/')}-index"


def append_new_lines(lines: DataFrame, log_paths: Sequence[str], append_to: str, batch: str | None = None) -> DataFrame:
    """Append the lines whose `(target, seq)` is not yet in the log; return the appended batch.

    The log is every location in `log_paths` plus `append_to`; new lines are written once, as
    a new batch folder under `append_to`, and the batch is returned as read back. Only those files
    of the log are read that can hold one of the lines. A batch with a name can be replayed after
    a failure: it replaces what its first attempt appended, and what that was doesn't count as stored.
    """
    spark = lines.sparkSession
    ensure_table(spark, f"{append_to.rstrip('/')}/batch=start", LOG_SCHEMA)
    name = batch or uuid.uuid4().hex
    ranges = log_ranges(spark, log_paths, append_to, but=name)
    fresh = not_stored(lines.select(*LOG_COLUMNS).dropDuplicates(["target", "seq"]), ranges)
    path = f"{append_to.rstrip('/')}/batch={name}"
    fresh.write.mode("overwrite" if batch else "errorifexists").parquet(path)
    write_ranges(spark, path, index_folder(append_to), name)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def ingest_output(
    raw: DataFrame,
    log_paths: Sequence[str],
    append_to: str,
    echo_to: str,
    quarantine_to: str,
    mode: str = "append",
    batch: str | None = None,
) -> DataFrame:
    """Stamp raw output, append new lines to the log, echo them, quarantine unusable rows.

    The echo receives exactly the lines appended by this run. `mode` is the write mode of
    the echo and quarantine outputs ("overwrite" for per-batch folders that a replay
    rewrites, with the batch's name in `batch`). Returns the stamped lines, one per distinct `(target, seq)`.
    """
    return ingest(raw, log_paths, append_to, echo_to, quarantine_to, mode, batch)[0]


def ingest(
    raw: DataFrame,
    log_paths: Sequence[str],
    append_to: str,
    echo_to: str,
    quarantine_to: str,
    mode: str = "append",
    batch: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """As `ingest_output`, returning (stamped lines, the batch of lines appended by this run)."""
    stamped = stamp_lines(raw).dropDuplicates(["target", "seq"])
    quarantined(raw).write.mode(mode).parquet(quarantine_to)
    appended = append_new_lines(stamped, log_paths, append_to, batch)
    appended.write.mode(mode).parquet(echo_to)
    return stamped, appended
