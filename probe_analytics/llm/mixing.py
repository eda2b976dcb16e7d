"""Mixing sources to target weights by budgets that run down a tree.

The tree's levels are columns, such as domain, language and source. Every node shares its budget
of tokens among its children by weight. A child that can't use its share, having too few tokens
even when repeated, leaves the rest to its siblings; only what all of them can't use together
had gone to their parent's siblings before. A leaf repeats its documents for whole epochs and
takes the last epoch's documents in a seeded order until its budget is reached.

The selection is stated by a few numbers for each leaf, so documents are chosen as they are read,
and nothing but sums for each leaf and each part of its order is shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from probe_analytics.sources.sinks import write_table

#: Bits of the seeded order that number its parts; the budget's end is looked for in one part.
PART_BITS = 14


def words_in(text: Column) -> Column:
    """Tokens of a text where nothing else counts them: runs without white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _path(levels: Sequence[str]) -> Column:
    """A node's name in the tree; null counts as an empty name."""
    return F.concat_ws("\x1f", *[F.coalesce(F.col(x).cast("string"), F.lit("")) for x in levels])


def _order(seed: int, epoch: Column, doc_id: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, doc_id)


def _budgets(leaves: DataFrame, depth: int, budget: float) -> DataFrame:
    """Adds `budget` to leaves (path1.., weight1.., capacity)."""
    leaves = leaves.withColumn("budget", F.least(F.lit(float(budget)), F.sum("capacity").over(Window.partitionBy(F.lit(0)))))
    for d in range(1, depth + 1):
        # one row for each node of this level; the leaves below it carry its figures
        own = [f"path{i}" for i in range(1, d + 1)]
        nodes = leaves.groupBy(*own).agg(F.max("budget").alias("budget"), F.max(f"weight{d}").alias("weight"), F.sum("capacity").alias("capacity"))
        siblings = Window.partitionBy(*(own[:-1] or [F.lit(0)]))
        order = siblings.orderBy(F.col("capacity") / F.col("weight"), own[-1])
        nodes = nodes.where("weight > 0").withColumns({
            "less": F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)),
            "rest": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
        })
        full = F.col("capacity") / F.col("weight") * F.col("rest") + F.coalesce("less", F.lit(0.0)) <= F.col("budget")
        nodes = nodes.withColumn("full", full).withColumns({
            "used": F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings),
            "open": F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings),
        })
        share = F.when(F.col("full"), F.col("capacity")).otherwise((F.col("budget") - F.col("used")) * F.col("weight") / F.col("open"))
        leaves = leaves.drop("budget").join(nodes.select(*own, F.greatest(share, F.lit(0.0)).alias("budget")), own)
    return leaves


def mixing_plan(
    sized: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple[str, ...], float], most_epochs: int = 4, seed: int = 1
) -> DataFrame:
    """One row for each leaf: path, tokens, budget, epochs (whole ones), last (where the last epoch ends).

    `sized` has doc_id, tokens and the columns in `levels`. `weights` gives nodes, named by their
    path from the root, a weight of 0 or more against their siblings; others weigh 1. If the
    whole tree can't fill the budget, everything is taken `most_epochs` times.
    """
    spark = sized.sparkSession
    paths = {f"path{d}": _path(levels[:d]) for d in range(1, len(levels) + 1)}
    leaf = f"path{len(levels)}"
    sized = sized.select("doc_id", F.greatest(F.coalesce("tokens", F.lit(0)), F.lit(0)).alias("tokens"), *[c.alias(k) for k, c in paths.items()])
    leaves = sized.groupBy(*paths).agg(F.sum("tokens").alias("tokens"))
    given = spark.createDataFrame([("\x1f".join(k), len(k), float(w)) for k, w in weights.items()] or [("", 0, 1.0)], "name string, depth int, weight double")
    for d in range(1, len(levels) + 1):
        own = given.where(F.col("depth") == d).select(F.col("name").alias(f"path{d}"), F.col("weight").alias(f"weight{d}"))
        leaves = leaves.join(own, f"path{d}", "left").fillna(1.0, [f"weight{d}"])
    wanted = F.least(*[F.col(f"weight{d}") for d in range(1, len(levels) + 1)], F.lit(1.0)) > 0
    leaves = write_table(leaves.withColumn("capacity", F.when(wanted, F.col("tokens") * float(most_epochs)).otherwise(0.0)), "mixing_leaves")
    shared = _budgets(leaves, len(levels), budget)
    whole = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0).cast("int")
    shared = write_table(
        shared.select(F.col(leaf).alias("path"), "tokens", "budget", whole.alias("epochs")).withColumn("left", F.col("budget") - F.col("epochs") * F.col("tokens")),
        "mixing_budgets",
    )
    # where the last epoch ends: first the part of the order, then the document in it
    partial = shared.where("left > 1e-6 * budget").select("path", "epochs", "left")
    ordered = sized.select(F.col(leaf).alias("path"), "doc_id", "tokens").join(partial, "path").withColumn("place", _order(seed, F.col("epochs"), F.col("doc_id")))
    ordered = ordered.withColumn("part", F.shiftright("place", 64 - PART_BITS))
    parts = ordered.groupBy("path", "part").agg(F.sum("tokens").alias("size"), F.first("left").alias("left"))
    parts = parts.withColumn("before", F.sum("size").over(Window.partitionBy("path").orderBy("part")) - F.col("size"))
    ends = parts.where("before < left AND before + size >= left").select("path", "part", "before")
    within = Window.partitionBy("path", "part").orderBy("place")
    last = (
        ordered.join(ends, ["path", "part"]).withColumn("taken", F.col("before") + F.sum("tokens").over(within))
        .where("taken >= left").groupBy("path").agg(F.min("place").alias("last"))
    )
    return write_table(shared.drop("left").join(last, "path", "left"), "mixing_plan")


def select_mixture(docs: DataFrame, plan: DataFrame, levels: Sequence[str], seed: int = 1) -> DataFrame:
    """The columns of `docs` and `mixing_epoch` (from 1): a row for each time a document is taken.

    The document in which a leaf's budget is reached is taken whole. Rows that share an id are
    taken together. Texts without tokens are taken in whole epochs and where the order has them.
    """
    chosen = plan.select(F.col("path").alias("mixing_path"), F.col("epochs").alias("mixing_whole"), F.col("last").alias("mixing_last"))
    joined = docs.join(chosen, _path(levels) == F.col("mixing_path"))
    again = F.coalesce((_order(seed, F.col("mixing_whole"), F.col("doc_id")) <= F.col("mixing_last")).cast("int"), F.lit(0))
    times = F.col("mixing_whole") + again
    return joined.where(times > 0).withColumn("mixing_epoch", F.explode(F.sequence(F.lit(1), times))).drop("mixing_path", "mixing_whole", "mixing_last")
