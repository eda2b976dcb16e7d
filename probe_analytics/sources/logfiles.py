"""Per-target text logs, as the monitor writes them: one UTF-8 file `ping-<target>.log` per
target, one line per probe output line, each ended by '\\n'.

Reading keeps every line exactly as written, including a '\\r' before the line end and a
leading byte-order mark, and numbers lines by their position in the file. Files are split
and read in parallel; no text is shuffled. Each split is summarised (first row id, line
count, bytes), splits are ordered within their file, and the running count of earlier
splits turns a row's position in its split into its position in the file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.scan import exclusive_prefix
from .batches import path_exists

LOG_GLOB = "ping-*.log"
BYTE_ORDER_MARK = "﻿"


def encode_target(target: str) -> str:
    """A target as written in a log file name: '%' as '%25', ':' as '%3A'."""
    return target.replace("%", "%25").replace(":", "%3A")


def log_file_name(target: str) -> str:
    return f"ping-{encode_target(target)}.log"


def _decoded_target(file_name):
    # _metadata.file_name is a URI path segment: undo its %XX escapes (keeping '+' as is),
    # then the file-name escapes of ':' and '%'.
    on_disk = F.url_decode(F.regexp_replace(file_name, r"\+", "%2B"))
    inner = F.regexp_extract(on_disk, r"(?s)^ping-(.*)\.log$", 1)
    return F.replace(F.replace(inner, F.lit("%3A"), F.lit(":")), F.lit("%25"), F.lit("%"))


def _numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Columns path, file_name, seq (1-based line position in the file), line of text files."""
    raw = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_size").alias("size"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    splits = raw.groupBy("path", "split").agg(
        F.min("row_id").alias("first_row"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + F.lit(1)).alias("bytes"),
        F.first("size").alias("size"),
    )
    placed = exclusive_prefix(splits, "path", "split", sums=["lines"])
    # The text reader drops a leading byte-order mark; the three bytes it leaves unaccounted
    # for in the file size reveal it (a missing final newline accounts for one at most).
    marks = splits.groupBy("path").agg(
        ((F.first("size") - F.sum("bytes")) >= F.lit(2)).alias("has_mark")
    )
    placed = placed.join(marks, "path").select("path", "split", "first_row", "prev_lines", "has_mark")
    rows = raw.join(placed, ["path", "split"], "inner")
    seq = (F.col("prev_lines") + F.col("row_id") - F.col("first_row") + F.lit(1)).alias("seq")
    line = F.when(
        (F.col("split") == 0) & (F.col("row_id") == F.col("first_row")) & F.col("has_mark"),
        F.concat(F.lit(BYTE_ORDER_MARK), F.col("line")),
    ).otherwise(F.col("line"))
    return rows.select("path", "file_name", seq, line.alias("line"))


def read_log_files(spark: SparkSession, folder: str, pattern: str = LOG_GLOB) -> DataFrame:
    """All `ping-<target>.log` files of a folder as (target, seq, line), seq = 1-based line position."""
    lines = _numbered_lines(spark, f"{folder.rstrip('/')}/{pattern}")
    return lines.select(_decoded_target(F.col("file_name")).alias("target"), "seq", "line")


def read_named_log_files(spark: SparkSession, targets: dict[str, str]) -> DataFrame:
    """Log files of any name as (target, seq, line); `targets` gives each path's target.

    Raises FileNotFoundError, before anything is read, when a file is missing.
    """
    if missing := [path for path in targets if not path_exists(spark, path)]:
        raise FileNotFoundError(f"no such log file: {', '.join(missing)}")
    # without scheme and host, which a given path may leave out
    plain = {spark._jvm.org.apache.hadoop.fs.Path(path).toUri().getPath(): target for path, target in targets.items()}
    names = F.broadcast(spark.createDataFrame([*plain.items()], "plain string, target string"))
    path = F.url_decode(F.regexp_replace(F.regexp_replace("path", r"^[a-zA-Z][^:/]*:(//[^/]*)?", ""), r"\+", "%2B"))
    return _numbered_lines(spark, *targets).withColumn("plain", path).join(names, "plain").select("target", "seq", "line")
