"""Ordered scans per target that do not put a whole target into one task.

Run detection needs, for every line, facts about all earlier lines of its target in `seq`
order: how many recoveries came before it and which stamp was seen last. A window
partitioned by target alone would send the whole history of a busy target to one task.
Instead lines are cut into chunks of at most `chunk_width` consecutive `seq` values
(`seq` is unique per target, so a chunk holds at most that many lines). Each chunk is
summarised, the summaries are scanned in order, and the result of all earlier chunks is
joined back. The summaries are themselves scanned in blocks of `block_width` chunks, so
the only per-target sequential step sees `seq range / (chunk_width * block_width)` rows.

Every summary here is a monoid: a count that adds up, or the last non-NULL value in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 15
DEFAULT_BLOCK_WIDTH = 1 << 12

#: About so many rows at most meet in one task, however long the log.
ROWS_A_TASK = 1 << 19


def bucket_of(order_col: str, width: int):
    """`order div width`: non-decreasing in the order column, so buckets keep line order."""
    if width < 1:
        raise ValueError("width must be at least 1")
    # coalesce keeps the column non-nullable, so joins on it infer no extra filters and
    # the branches of one plan keep identical, reusable shuffles.
    return F.coalesce(F.expr(f"`{order_col}` div {int(width)}"), F.lit(0))


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Deal `rows` out by `keys` to as many tasks as keep the memory of each bounded.

    Spark merges shuffle partitions by their compressed size, and flags and stamps of log lines
    take a hundred times as much memory once read. So from one full task a core on, their number
    is set by the number of rows; counting the rows of a stored table reads no columns.
    """
    spark = rows.sparkSession
    tasks = -(-rows.count() // ROWS_A_TASK)
    if tasks <= spark.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    # no fewer than in other shuffles, or joins would deal these rows out again
    return rows.repartition(max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


#: Rows that share a key in a join of pairs meet in blocks of about so many by so many.
BLOCK_SIDE = 1 << 8

#: The columns that name a block of pairs besides the key.
BLOCK_COLUMNS = ["_left_block", "_right_block"]


def deal_out_pairs(left: DataFrame, right: DataFrame, key: str) -> tuple[DataFrame, DataFrame, int]:
    """Lay out two tables for an inner join on `key` that makes many pairs of few rows.

    The pairs of a key grow with the square of its rows, so a key that many rows share would be too
    much for one task. Its rows are cut into blocks on both sides, and each block of `left` meets
    each of `right` once. Join the results on `[key, *BLOCK_COLUMNS]`. The number of tasks follows
    the number of pairs, and is returned too.
    """
    from ..sources.sinks import cut_lineage

    blocks = F.ceil(F.count(F.lit(1)) / F.lit(BLOCK_SIDE))
    sizes = cut_lineage(
        left.groupBy(key).agg(F.count(F.lit(1)).alias("_n_left"), blocks.alias("_left_blocks"))
        .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_n_right"), blocks.alias("_right_blocks")), key)
    )
    repeated = F.col("_n_left") * F.col("_right_blocks") + F.col("_n_right") * F.col("_left_blocks")
    totals = sizes.agg(F.sum(F.col("_n_left") * F.col("_n_right")), F.sum(repeated)).first()
    tasks, placing_tasks = (max(1, -(-(total or 0) // ROWS_A_TASK)) for total in totals)

    def placed(rows: DataFrame, own: str, other: str) -> DataFrame:
        own_block = F.pmod(F.xxhash64(*rows.columns), F.col(f"{own}s")).alias(own)
        other_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)).alias(other)
        # rows are few before they are repeated for each block of the other side, so that is shared out too
        sized = rows.join(sizes, key).repartition(placing_tasks, *rows.columns)
        return sized.select(*rows.columns, own_block, other_block).repartition(tasks, key, *BLOCK_COLUMNS)

    return placed(left, *BLOCK_COLUMNS), placed(right, *reversed(BLOCK_COLUMNS)), tasks


def last_in_order(value: str, order: str):
    """Aggregate: the value at the largest `order` among rows where the value is not NULL."""
    return F.max(F.when(F.col(value).isNotNull(), F.struct(F.col(order), F.col(value)))).getField(value)


def exclusive_prefix(
    summary: DataFrame,
    key: str,
    order: str,
    sums: Sequence[str] = (),
    lasts: Sequence[str] = (),
    block_width: int = DEFAULT_BLOCK_WIDTH,
    prefix: str = "prev_",
    maxes: Sequence[str] = (),
) -> DataFrame:
    """For each row, combine all rows of the same key with a smaller `order` value.

    Adds `prev_<c>` for each column in `sums` (sum over earlier rows, 0 when none) and
    for each column in `lasts` (last non-NULL value over earlier rows in order, NULL when
    none) and for each column in `maxes` (largest value over earlier rows, NULL when none).
    `order` must be unique per key.
    """
    if not sums and not lasts and not maxes:
        raise ValueError("nothing to scan")
    # One shuffle of the summary feeds both the in-block scan and the block totals.
    summary = summary.withColumn("_block", bucket_of(order, block_width)).repartition(key, "_block")
    rows = summary
    within = Window.partitionBy(key, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"_in_{c}") for c in sums],
        *[F.last(c, ignorenulls=True).over(within).alias(f"_in_{c}") for c in lasts],
        *[F.max(c).over(within).alias(f"_in_{c}") for c in maxes],
    )
    blocks = summary.groupBy(key, "_block").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sums],
        *[last_in_order(c, order).alias(f"_tot_{c}") for c in lasts],
        *[F.max(c).alias(f"_tot_{c}") for c in maxes],
    )
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        key,
        "_block",
        *[F.coalesce(F.sum(f"_tot_{c}").over(earlier), F.lit(0)).alias(f"_blk_{c}") for c in sums],
        *[F.last(f"_tot_{c}", ignorenulls=True).over(earlier).alias(f"_blk_{c}") for c in lasts],
        *[F.max(f"_tot_{c}").over(earlier).alias(f"_blk_{c}") for c in maxes],
    )
    out = rows.join(blocks, [key, "_block"], "inner")
    return out.select(
        *[c for c in summary.columns if c != "_block"],
        *[(F.col(f"_blk_{c}") + F.col(f"_in_{c}")).alias(prefix + c) for c in sums],
        *[F.coalesce(F.col(f"_in_{c}"), F.col(f"_blk_{c}")).alias(prefix + c) for c in lasts],
        *[F.greatest(F.col(f"_in_{c}"), F.col(f"_blk_{c}")).alias(prefix + c) for c in maxes],
    )


def number_within(
    rows: DataFrame,
    key: str,
    order: str,
    alias: str = "line_no",
    bucket_width: int = DEFAULT_CHUNK_WIDTH,
    block_width: int = DEFAULT_BLOCK_WIDTH,
    materialize: bool = True,
) -> DataFrame:
    """Number the rows of each key 1, 2, … in `order` (unique per key, integral).

    Rows are numbered inside buckets of `bucket_width` order values, and each bucket adds
    the row count of all earlier buckets of its key, so no task holds all rows of a key.
    The rows are read twice (numbering and bucket counts), so they are computed once and
    checkpointed first, unless the caller already did (`materialize=False`).
    """
    from ..sources.sinks import cut_lineage

    bucketed = rows.withColumn("_nb", bucket_of(order, bucket_width))
    if materialize:
        bucketed = cut_lineage(bucketed)
    local = bucketed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(key, "_nb").orderBy(order)).cast("long")
    )
    counts = bucketed.groupBy(key, "_nb").agg(F.count(F.lit(1)).alias("_n"))
    earlier = exclusive_prefix(counts, key, "_nb", sums=["_n"], block_width=block_width)
    return local.join(earlier.select(key, "_nb", "prev__n"), [key, "_nb"], "inner").select(
        *rows.columns, (F.col("prev__n") + F.col("_rn")).alias(alias)
    )
