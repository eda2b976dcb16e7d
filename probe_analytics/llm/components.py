"""Connected components of a graph of links, with joins and grouped minima only.

Each pass first hangs every node's larger neighbours on the smallest node it can see, then its
smaller ones, so long chains shorten geometrically and a node with very many links is never
gathered in one task. Every pass is written as a table, whose size tells Spark whether the next
pass can broadcast its joins or has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probe_analytics.sources.sinks import write_table


def _hang_larger(links: DataFrame) -> DataFrame:
    """Links (node, to) with node > to, after each node has hung its larger neighbours on the least node it sees."""
    both = links.select(F.explode(F.array(F.struct("node", "to"), F.struct(F.col("to").alias("node"), F.col("node").alias("to")))).alias("link"))
    least = both.groupBy("link.node").agg(F.min("link.to").alias("least")).select(F.col("node").alias("to"), F.least("least", "node").alias("least"))
    return links.join(least, "to").select("node", F.col("least").alias("to"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """As `_hang_larger`, after each node has hung itself and its smaller neighbours on the least of these."""
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    hung = links.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
    return hung.where("node <> to")


def _finished(links: DataFrame) -> bool:
    """Whether each node hangs on one other node that hangs on none."""
    ends = links.select(F.explode(F.array(F.struct(F.col("node").alias("id"), F.lit(1).alias("hangs")), F.struct(F.col("to").alias("id"), F.lit(0).alias("hangs")))).alias("end"))
    return ends.groupBy("end.id").agg(F.sum("end.hangs").alias("up"), F.count("*").alias("all")).where("up > 1 OR up = 1 AND all > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node, component: the smallest node that each node of `links` can reach.

    `links` has integer columns `node` and `to`, in any direction, repeated or not; links with
    a null or from a node to itself count for nothing. Nodes that are the smallest of their
    component are not returned.
    """
    links = links.where("node <> to").select(F.greatest("node", "to").alias("node"), F.least("node", "to").alias("to")).distinct()
    links = write_table(links, "components")
    while not _finished(links):
        links = write_table(_hang_smaller(_hang_larger(links)).distinct(), "components")
    return links.select("node", F.col("to").alias("component"))
