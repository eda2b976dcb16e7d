"""Tables of log lines that grow by named batches, with an index of what each file holds.

A table's folder has two parts: `rows/batch=<name>` and `ranges/batch=<name>`. The ranges give,
for each file and target, the smallest and largest `seq`. Whether a line is already stored is
asked of those files only whose ranges can hold it, so adding new lines to a long log doesn't read
the log. A batch that is written again under its name replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_SCHEMA = "path string, target string, first_seq bigint, last_seq bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any file system that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop_path)


def ensure_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty Parquet table folder if there is none yet."""
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("append").parquet(path)


def key_ranges(stored: DataFrame) -> DataFrame:
    """Per file and target of a Parquet table, the smallest and largest seq."""
    path = F.url_decode(F.regexp_replace(F.col("_metadata.file_path"), r"\+", "%2B"))
    return stored.select(path.alias("path"), "target", "seq").groupBy("path", "target").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def write_ranges(spark: SparkSession, table: str, folder: str, name: str) -> None:
    """Index the Parquet files under `table` as batch `name` of `folder`."""
    stored = spark.read.schema("target string, seq bigint").parquet(table)
    key_ranges(stored).coalesce(1).write.mode("overwrite").parquet(f"{folder}/ranges/batch={name}")


def write_batch(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Store `rows` (target, seq, ...) as batch `name` and index it; returns the batch as read back."""
    spark = rows.sparkSession
    path = f"{folder}/rows/batch={name}"
    rows.write.mode("overwrite").parquet(path)
    write_ranges(spark, path, folder, name)
    return spark.read.schema(rows.schema).parquet(path)


def read_ranges(spark: SparkSession, folder: str, but: str | None = None) -> DataFrame:
    """The index of all batches, or of all but one."""
    ensure_table(spark, f"{folder}/ranges/batch=none", RANGE_SCHEMA)
    ranges = spark.read.schema(RANGE_SCHEMA + ", batch string").parquet(f"{folder}/ranges")
    return ranges.where(F.col("batch") != F.lit(but)) if but is not None else ranges


def files_of(ranges: DataFrame) -> list[str]:
    """The distinct files of an index or a part of it."""
    return [row.path for row in ranges.select("path").distinct().collect()]


def files_holding(ranges: DataFrame, rows: DataFrame) -> list[str]:
    """Files that can hold a `(target, seq)` of `rows`."""
    wanted = rows.groupBy("target").agg(F.min("seq").alias("least"), F.max("seq").alias("most"))
    return files_of(ranges.join(wanted, "target").where("first_seq <= most AND last_seq >= least"))


def not_stored(rows: DataFrame, ranges: DataFrame) -> DataFrame:
    """Rows whose `(target, seq)` is in none of the indexed files."""
    files = files_holding(ranges, rows)
    if not files:
        return rows
    stored = rows.sparkSession.read.schema("target string, seq bigint").parquet(*files)
    return rows.join(stored, ["target", "seq"], "left_anti")
