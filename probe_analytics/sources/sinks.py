"""Writing result tables.

Tables go under the shared folder the cluster names in `spark.checkpoint.dir` unless a
folder is given, so every executor can read them back and lineage is cut at the write.
Each write goes to a fresh sub-folder; nothing existing is replaced or removed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables, state and checkpoints (`spark.checkpoint.dir`)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def fresh_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A new, unused folder for one run of a job."""
    return f"{(root or shared_dir(spark)).rstrip('/')}/{name}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by: list | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write `df` as a Parquet table and return the table as read back."""
    spark = df.sparkSession
    target = path or fresh_path(spark, name)
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(target)
    return spark.read.parquet(target)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute `df` once and store it in the checkpoint folder, for plans that read it several times.

    Used at fork points of small derived tables (outages, report rows), so the log is not
    scanned and shuffled again for every branch.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)


def cut_lineage_together(*tables: DataFrame) -> list[DataFrame]:
    """As `cut_lineage` for several tables at once, so that they share what they have in common."""
    parts = [table.withColumn("_part", F.lit(n)) for n, table in enumerate(tables)]
    stored = cut_lineage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts))
    return [stored.where(F.col("_part") == n).select(*table.columns) for n, table in enumerate(tables)]


#: Opening a file takes longer than writing a usual report, so a task writes so many reports.
REPORTS_A_TASK = 50


def write_text_reports(report: DataFrame, key: str, folder: str, mode: str = "errorifexists") -> None:
    """Write each report (rows of one `key`) as its own text output, lines in `line_no` order.

    Every key gets a folder `<key>=<value>` of text files; range partitioning on
    `(key, line_no)` keeps a long report in several consecutive part files (read in name
    order they give the lines in order), so no single task has to hold a whole large report.
    Many reports are dealt out by their number, since by size Spark would leave thousands of small
    ones to one task.
    """
    tasks = 1 + report.select(key).distinct().count() // REPORTS_A_TASK
    spread = report.repartitionByRange(tasks, key, "line_no") if tasks > 1 else report.repartitionByRange(key, "line_no")
    (
        spread.sortWithinPartitions(key, "line_no")
        .select(key, "text")
        .write.mode(mode)
        .partitionBy(key)
        .text(folder)
    )
