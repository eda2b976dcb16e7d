"""Bounded samples of labelled rows for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by its id's CRC."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 5 == 0, F.lit(False))


def at_most(rows: DataFrame, most: int, key: str = "doc_id") -> DataFrame:
    """About `most` rows, chosen by a hash of `key`; all if there are no more than that."""
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1e6 * most / n))


def at_most_of_each(rows: DataFrame, most: int, group: str, key: str = "doc_id") -> DataFrame:
    """About `most` rows, as many of each `group` as there are, up to an even share."""
    sizes = rows.groupBy(group).count().collect()
    shares = [(row[0], min(1e6, 1e6 * most / len(sizes) / row[1])) for row in sizes]
    shares = rows.sparkSession.createDataFrame(shares, f"{group} string, sample_share double")
    chosen = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < F.col("sample_share")
    return rows.join(F.broadcast(shares), group).where(chosen).select(rows.columns)
