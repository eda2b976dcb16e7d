"""Structure the raw log: one row per line, with its stamp and its probe flags.

The log may hold the same `(target, seq)` line more than once (a collector delivered it
again); every operator here works on distinct lines. Stamps and flags are plain column
expressions, evaluated in the scan stage before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..functions import patterns as P


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """One row per `(target, seq)`: copies of a line are identical rows, which a hash aggregate collapses."""
    return log_lines.select("target", "seq", "line").distinct()


def parse_log(log_lines: DataFrame) -> DataFrame:
    """Distinct lines with `ts`, `is_failure`, `is_success` and `status`; a NULL line reads as ''.

    Output: target, seq, line, ts, is_failure, is_success, status.
    """
    lines = distinct_lines(log_lines).select(
        "target", "seq", P.text_or_empty("line").alias("line")
    )
    return classify_probes(lines.withColumn("ts", P.leading_stamp("line")))


def classify_probes(lines: DataFrame) -> DataFrame:
    """Add the two independent probe flags and the combined status of each line."""
    return (
        lines.withColumn("is_failure", P.is_failure("line"))
        .withColumn("is_success", P.is_success("line"))
        .withColumn("status", P.status())
    )


def probe_flags(log_lines: DataFrame) -> DataFrame:
    """Stamp and flags only, without the line text: the narrow input of run detection.

    Copies of a line give identical rows here, so dropping the text before the shuffle that
    removes copies keeps that shuffle small even when lines are long.
    Output: target, seq, ts, is_failure, is_success.
    """
    return log_lines.select(
        "target",
        "seq",
        P.leading_stamp("line").alias("ts"),
        P.is_failure("line").alias("is_failure"),
        P.is_success("line").alias("is_success"),
    )
