"""Ranked lexical search turned round: few items are the index, all documents stream through it.

Search engines index documents and send queries to them. Here the items (questions, benchmark
passages) are known beforehand and far smaller than the corpus, so an inverted index over their
terms is broadcast. Each task counts the terms of one document after the other, adds up the scores
of the items that share them, and keeps a bounded heap of the best documents for each item. The
heaps are then merged, first within groups of tasks. The corpus is never shuffled.

Items are taken in blocks of a bounded size, each with an index and a pass of its own.

A document's score for an item is the sum over the item's terms, repeats included, of
`w * ((10^9 * tf) div (1000 * tf + 12 * m))`: `w = floor(1000 * ln((2N + 2) / (2df + 1)))` weighs
rare terms, and `m = 75 + (25 * n * N) div L` long documents down (`N` documents with a term, `L`
their terms, `n` this document's terms, `df` documents with the term, `tf` its occurrences).
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks, texts_of

#: Bytes of item texts in one index.
ITEM_BLOCK_BYTES = 8 << 20
#: Tasks whose heaps are merged first.
TASKS_MERGED = 256
#: Letters of terms: digits, a-z and all bytes of characters beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b if chr(b).isalnum() or b > 0x7F else 0x20 for b in range(0x80)).lower() + bytes(range(0x80, 0x100))


def terms_of(text: str) -> list[bytes]:
    """The terms of a text, in order."""
    return text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


class ItemIndex:
    """For each term, the items that hold it and how often they do."""

    def __init__(self, texts: list[str]) -> None:
        postings: dict[bytes, list[tuple[int, int]]] = {}
        for item, text in enumerate(texts):
            for term, times in Counter(terms_of(text)).items():
                postings.setdefault(term, []).append((item, times))
        self.size = len(texts)
        self.numbers = {term: i for i, term in enumerate(postings)}
        self.items = [np.array([p[0] for p in ps], np.int64) for ps in postings.values()]
        self.times = [np.array([p[1] for p in ps], np.int64) for ps in postings.values()]


def count_terms(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, all terms, and for each indexed term the documents that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = index.value.numbers
        held, documents, terms = Counter(), 0, 0
        for batch in batches:
            for block in text_blocks(batch, "text"):
                for text in texts_of(block):
                    found = terms_of(text)
                    documents, terms = documents + bool(found), terms + len(found)
                    held.update(numbers.keys() & set(found))
        rows = [(-1, documents), (-2, terms), *((numbers[t], n) for t, n in held.items())]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["term", "n"])

    sums = {r.term: r.n for r in docs.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    held = np.array([sums.get(i, 0) for i in range(len(index.value.numbers))], np.int64)
    return sums.get(-1, 0), sums.get(-2, 0), held


def best_of_tasks(docs: DataFrame, index, weights, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """Columns item (its number in the index), doc_id, score: each task's `k` best documents of each item."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, items, times, weight = index.value.numbers, index.value.items, index.value.times, weights.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in range(index.value.size)]
        least = np.ones(len(heaps), np.int64)  # a score below this doesn't enter the heap
        for batch in batches:
            for block in text_blocks(batch, "text"):
                for doc_id, text in zip(block.column("doc_id").to_pylist(), texts_of(block)):
                    counts = Counter(terms_of(text))
                    long = 12 * (75 + 25 * counts.total() * n_docs // max(1, n_terms))
                    scores = np.zeros(len(heaps), np.int64)
                    for term in numbers.keys() & counts.keys():
                        i, tf = numbers[term], counts[term]
                        scores[items[i]] += times[i] * (weight[i] * (1_000_000_000 * tf // (1000 * tf + long)))
                    for item in np.flatnonzero(scores >= least).tolist():
                        entry = (int(scores[item]), -doc_id)  # of equal scores, the smaller id is better
                        if len(heaps[item]) < k:
                            heappush(heaps[item], entry)
                        else:
                            heappushpop(heaps[item], entry)
                        if len(heaps[item]) == k:
                            least[item] = heaps[item][0][0]
        rows = [(item, -other, score) for item, heap in enumerate(heaps) for score, other in heap]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], ["item", "doc_id", "score"])

    keyed = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text")
    return keyed.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def merged(heaps: DataFrame, k: int) -> DataFrame:
    """Each item's `k` best of all tasks, with their `rank`."""
    best = [F.desc("score"), "doc_id"]
    groups = heaps.withColumn("task_group", F.floor(F.spark_partition_id() / TASKS_MERGED))
    first = Window.partitionBy("item_id", "task_group").orderBy(*best)
    fewer = groups.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    return fewer.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best))).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Columns item_id, rank (from 1), doc_id, score: the `k` best documents of each item.

    `docs` has doc_id and text, `items` item_id and text; other columns are not read. Documents
    with no term of an item are not its results, so items without terms have none. Equal scores
    are ranked by doc_id. Null texts have no terms. Documents without an id are counted but never
    returned, items without an id are left out; repeated rows of an item are one item, and texts
    that share an `item_id` are joined. Repeated rows of a document are ranked one by one.
    """
    spark = docs.sparkSession
    items = items.where("item_id IS NOT NULL").groupBy("item_id").agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // ITEM_BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r.text for r in rows]))
        n_docs, n_terms, held = count_terms(docs, index)
        weights = spark.sparkContext.broadcast([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in held])
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(rows)], f"item bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        best = best_of_tasks(docs, index, weights, n_docs, n_terms, k)
        found.append(best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score"))
    return merged(reduce(DataFrame.unionByName, found), k).select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
