"""Nearest neighbours by inner product, through learned partitions.

On a bounded sample, a graph of nearest neighbours is cut into equal parts along its weakest
links (each cut at the median of the graph's slowest vibration), and a softmax classifier learns
which part a vector belongs to. The classifier sends every vector to its most probable part and
each query to as many parts as the sample needs for the wanted recall. Vectors of a part are
searched in blocks, so a part of any size, or many copies of one vector, make more tasks and not
longer ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probe_analytics.llm.samples import at_most
from probe_analytics.sources.sinks import write_table

CUTS = 4
NEIGHBOURS = 10
BLOCK_VECTORS, BLOCK_QUERIES = 50_000, 10_000
SCHEMA = "query_id bigint, vec_id bigint, score double"


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def cut_graph(near: np.ndarray, cuts: int) -> np.ndarray:
    """Part of each node of a neighbour graph: 2^cuts parts whose sizes differ by `cuts` at most."""
    part = np.zeros(len(near), np.int64)
    noise = np.random.default_rng(9)
    for _ in range(cuts):
        new = part * 2
        for p in np.unique(part):
            own = np.flatnonzero(part == p)
            place = np.full(len(near), -1)
            place[own] = np.arange(len(own))
            links = place[near[own]]
            inside = links >= 0
            x = noise.standard_normal(len(own))
            for _ in range(100):  # smooth over the links, without what all nodes have in common
                pulled = np.where(inside, x[links], x[:, None]).sum(1)
                np.add.at(pulled, links[inside], np.broadcast_to(x[:, None], links.shape)[inside])
                x = pulled / (links.shape[1] + np.bincount(links[inside], minlength=len(own)))
                x -= x.mean()
                x /= np.linalg.norm(x) + 1e-300
            new[own[np.argsort(x, kind="stable")[len(own) // 2 :]]] += 1
        part = new
    return part


class Partitions:
    """Routes vectors to parts, and says to how many parts a query has to go."""

    def __init__(self, sample: np.ndarray, k: int, recall: float) -> None:
        x = unit(sample)
        self.size = x.shape[1]
        parts = 1 << CUTS if len(x) >= 64 * (1 << CUTS) else 1
        self.weights = np.zeros((self.size + 1, parts))
        self.probes = parts
        if parts == 1:
            return
        near = np.concatenate([self._nearest(sample, x[i : i + 512], NEIGHBOURS + 1)[:, 1:] for i in range(0, len(x), 512)])
        wanted = np.eye(parts)[cut_graph(near, CUTS)]
        ones = np.column_stack([x, np.ones(len(x))])
        speed = np.zeros_like(self.weights)
        for _ in range(300):
            speed = 0.9 * speed + ones.T @ (wanted - self._odds(ones)) / len(x) * 2
            self.weights += speed
        # the fewest parts with which the sample's own neighbours are found
        own = self.ranked(sample)
        asked = np.arange(0, len(x), max(1, len(x) // 500))
        true = np.argsort(-(sample[asked] @ sample.T), axis=1)[:, 1 : k + 1]
        found = [(own[asked, :m, None] == own[true, 0][:, None, :]).any(1).mean() for m in range(1, parts + 1)]
        self.probes = next((m for m, share in enumerate(found, 1) if share >= recall), parts)

    @staticmethod
    def _nearest(sample: np.ndarray, asked: np.ndarray, k: int) -> np.ndarray:
        return np.argsort(-(asked @ unit(sample).T), axis=1)[:, :k]

    def _odds(self, x: np.ndarray) -> np.ndarray:
        z = x @ self.weights
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable first."""
        x = np.column_stack([unit(vectors), np.ones(len(vectors))])
        return np.argsort(-(x @ self.weights), axis=1, kind="stable")


def usable(vector: str) -> str:
    """A SQL condition: neither null nor zero, and no component null, infinite or not a number."""
    finite = "x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')"
    return f"{vector} IS NOT NULL AND forall({vector}, x -> {finite}) AND exists({vector}, x -> x <> 0)"


def vectors_of(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _routed(vectors: DataFrame, model: Partitions, probes: int) -> DataFrame:
    """Columns id, vector, part: a row for each of a vector's `probes` most probable parts."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = shared.value.ranked(vectors_of(batch.column("vector"), shared.value.size))[:, :probes]
                row = pa.array(np.repeat(np.arange(batch.num_rows), parts.shape[1]))
                yield pa.RecordBatch.from_arrays([*batch.take(row).columns, pa.array(parts.ravel(), pa.int32())], ["id", "vector", "part"])

    return vectors.mapInArrow(run, "id bigint, vector array<double>, part int")


def best_of(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query, the ids and inner products of its k nearest vectors; of equal ones, the smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order] + 0.0)
    # of equal vectors, none but the first k and the query itself can be among the results
    _, same = np.unique(vectors.view([("", vectors.dtype)] * vectors.shape[1]).ravel(), return_inverse=True)
    by_value = np.argsort(same, kind="stable")
    first = np.searchsorted(same[by_value], same[by_value])
    keep = np.sort(by_value[np.arange(len(same)) - first <= k])
    ids, vectors = ids[keep], vectors[keep]
    for start in range(0, len(queries), 128):
        rough = queries[start : start + 128] @ vectors.T
        for i, row in enumerate(rough, start):
            row[ids == query_ids[i]] = -np.inf
            few = min(k, len(row))
            least = np.partition(row, len(row) - few)[len(row) - few]
            near = np.flatnonzero((row >= least - 1e-9 * max(1.0, abs(least))) & (row > -np.inf)) if least > -np.inf else np.flatnonzero(row > -np.inf)
            exact = (vectors[near] * queries[i]).sum(1)
            top = np.lexsort((ids[near], -exact))[:k]
            yield int(query_ids[i]), ids[near][top], exact[top]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.98, sample: int = 4_000, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Columns query_id, rank (from 1), vec_id, score: each query's k nearest among `vectors`, itself left out.

    The score is the inner product in double precision; ties go to the smaller id. Vectors that
    are null, zero, of another length than most or hold null or infinite components take no
    part. The partitions are fitted on about `sample` vectors, for the given `recall` there.
    Rows that share an id are told apart by their vectors only.
    """
    def clean(rows: DataFrame) -> DataFrame:
        return rows.where(usable(vector_column)).select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("id IS NOT NULL")

    base, asked = clean(vectors), clean(queries)
    size = (base.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first() or [0])[0]
    if not size:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    base, asked = base.where(F.size("vector") == size), asked.where(F.size("vector") == size)
    model = Partitions(np.array([r.vector for r in at_most(base.dropDuplicates(["vector"]), sample, "id").select("vector").collect()]), k, recall)
    base = write_table(_routed(base, model, 1), "neighbour_vectors")
    asked = write_table(_routed(asked, model, model.probes), "neighbour_queries")
    blocks = base.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("blocks"))
    lots = asked.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("lots"))
    grid = F.broadcast(blocks.join(lots, "part"))  # a row for each part
    place, every = (lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1)))
    base = base.join(grid, "part").select("part", place("blocks").alias("block"), every("lots").alias("lot"), "id", "vector")
    asked = asked.join(grid, "part").select("part", every("blocks").alias("block"), place("lots").alias("lot"), "id", "vector")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if len(left) and len(right):
            ids, x, query_ids, q = (f(t) for t in (left, right) for f in (lambda t: t["id"].to_numpy(), lambda t: vectors_of(t["vector"].combine_chunks(), size)))
            found = [*best_of(query_ids, q, ids, x, k)]
        columns = [np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64), *(np.concatenate([np.zeros(0, t), *(f[i] for f in found)]) for i, t in ((1, np.int64), (2, float)))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    keys = ["part", "block", "lot"]
    found = base.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, SCHEMA)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
