"""One outage history from archived outage lists and the outages of the present log.

The same outage is often known several times: listed by several reports, first as still down and
later with its end, and found again in the log. Entries of a target that share a second are one
outage, also through a chain of others. A running maximum of ends over the distinct start seconds
finds where such a chain begins; it is scanned in blocks of a day, so a target with many entries
isn't one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .archive import distinct_records
from .scan import exclusive_prefix
from .watched import epoch_seconds

ENTRY_COLUMNS = ["target", "start_ts", "end_ts", "fails", "source"]
DAY_SECONDS = 86_400


def outage_entries(records: DataFrame, outages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Entries of both sources, and those set aside because they don't tell when they began.

    Columns: target, start_ts, end_ts, fails, source (`archive` or `log`).
    """
    archived = distinct_records(records).withColumn("source", F.lit("archive")).select(*ENTRY_COLUMNS)
    entries = archived.unionByName(outages.withColumn("source", F.lit("log")).select(*ENTRY_COLUMNS))
    known = epoch_seconds("start_ts").isNotNull()
    return entries.where(known), entries.where(~known)


def merge_entries(entries: DataFrame, block_seconds: int = DAY_SECONDS) -> DataFrame:
    """One row for each outage: target, start_ts, end_ts, fails, archived, detected.

    An end that isn't a real time, or comes before its start, is unknown: the entry then stands
    for its first second only. `fails` is the largest count of an outage's entries.
    """
    began, ended = epoch_seconds("start_ts"), epoch_seconds("end_ts")
    timed = entries.select("*", began.alias("began"), F.when(ended >= began, ended).alias("ended"))
    starts = timed.groupBy("target", "began").agg(
        F.min("start_ts").alias("start_ts"),
        F.max(F.when(F.col("ended").isNotNull(), F.col("end_ts"))).alias("end_ts"),
        F.coalesce(F.max("ended"), F.col("began")).alias("until"),
        F.max("fails").alias("fails"),
        F.count(F.when(F.col("source") == "archive", 1)).alias("archived"),
        F.count(F.when(F.col("source") == "log", 1)).alias("detected"),
    )
    reached = exclusive_prefix(starts, "target", "began", maxes=["until"], block_width=block_seconds)
    opens = F.col("prev_until").isNull() | (F.col("began") > F.col("prev_until"))
    opened = reached.withColumn("opening", F.when(opens, F.col("began")))
    chained = exclusive_prefix(opened, "target", "began", lasts=["opening"], block_width=block_seconds)
    return chained.groupBy("target", F.coalesce("opening", "prev_opening").alias("opening")).agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.max("fails").alias("fails"),
        F.sum("archived").alias("archived"), F.sum("detected").alias("detected"),
    ).drop("opening")
