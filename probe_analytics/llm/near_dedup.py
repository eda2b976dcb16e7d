"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian verification.

A document's set is its distinct 5-word shingles (A-Z as a-z; a shorter text is one shingle).
Documents with equal sets form a class, and only classes are compared, so exact copies cost
one comparison for all.

Candidates share a band of their MinHash signatures. Their signatures are compared a batch of
values at a time; a pair is dropped as soon as the posterior probability that its similarity
reaches the threshold falls below `miss`. All others are verified on their full sets.

Pairs within a large bucket are not all listed. First, every member is compared with the first
of its bucket. Only buckets that then hold several components go on: those with common members
form a family, whose sets are compared in blocks of bounded size, and only between components.
So every link between components is found, and links are all that leaves a block.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks
from probe_analytics.llm.components import connected_components
from probe_analytics.llm.wordhash import sequences, words_of
from probe_analytics.sources.sinks import write_table

SHINGLE_WORDS = 5
#: At similarity 0.75, all bands of a pair differ with probability (1 - 0.75^4)^32 = 5e-6.
BANDS, BAND_ROWS = 32, 4
HASHES = BANDS * BAND_ROWS
FACTORS = np.random.default_rng(8).integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
SIGNATURES = "doc_id bigint, n_shingles bigint, set_key binary, signature binary"
#: Text whose words are hashed at once; the arrays for it take some fifty times as much memory.
TEXT_BYTES = 1 << 18
#: Shingles in one side of a block of a family.
BLOCK_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, _, _, first = words_of(column, fold_case=True)
    for start, end in zip(first[:-1].tolist(), first[1:].tolist()):
        yield np.unique(sequences(words[start:end], min(SHINGLE_WORDS, end - start))) if end > start else np.zeros(0, np.uint64)


def minhash(shingles: np.ndarray) -> np.ndarray:
    """For each of the hash functions, the smallest value over a set (the upper 32 bits)."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i : i + 1024, None] * FACTORS).min(0), out=least)
    return (least >> np.uint64(32)).astype("<u4")


def signatures(docs: DataFrame) -> DataFrame:
    """Columns doc_id, n_shingles, set_key (equal for equal sets, null if empty), signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", TEXT_BYTES):
                sets = list(shingle_sets(block.column("text")))
                keys = [blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
                signs = [minhash(s).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()), pa.array(signs, pa.binary())],
                    ["doc_id", "n_shingles", "set_key", "signature"],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SIGNATURES)


def least_matches(threshold: float, miss: float, step: int = 32) -> dict[int, int]:
    """After n compared values, the fewest matches with which a pair goes on.

    With a uniform prior, the similarity's posterior after m matches in n is Beta(m + 1, n - m + 1),
    which exceeds t with the probability that Binomial(n + 1, t) is at most m.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return {n: next(m for m in range(n + 1) if reaches(m, n) >= miss) for n in range(step, HASHES + 1, step)}


def plausible(a: np.ndarray, b: np.ndarray, limits: dict[int, int]) -> np.ndarray:
    """Which rows of signatures (either side may be a single row) the posterior doesn't rule out."""
    a, b = np.broadcast_arrays(a, b)
    live, matches, done = np.arange(len(a)), np.zeros(len(a), int), 0
    for n, least in limits.items():
        matches = matches + (a[live, done:n] == b[live, done:n]).sum(1)
        live, matches, done = live[matches >= least], matches[matches >= least], n
    return live


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union of two sorted sets."""
    few, many = (a, b) if len(a) < len(b) else (b, a)
    if 100 * len(few) < percent * len(many):
        return False
    common = int((many[np.minimum(np.searchsorted(many, few), len(many) - 1)] == few).sum())
    return 100 * common >= percent * (len(a) + len(b) - common)


def survivors(pairs: DataFrame, threshold: float, miss: float) -> DataFrame:
    """The pairs (a, b, signature_a, signature_b) that the posterior doesn't rule out: a, b."""
    limits = least_matches(threshold, miss)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u4").reshape(-1, HASHES) for c in ("signature_a", "signature_b"))
                yield batch.select(["a", "b"]).take(pa.array(plausible(a, b, limits)))

    return pairs.select("a", "b", "signature_a", "signature_b").mapInArrow(run, "a bigint, b bigint")


def full_sets(docs: DataFrame) -> DataFrame:
    """Columns id, shingles: the whole set of each document, 8 bytes a shingle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text", TEXT_BYTES):
                sets = pa.array([s.tobytes() for s in shingle_sets(block.column("text"))], pa.binary())
                yield pa.RecordBatch.from_arrays([block.column("id"), sets], ["id", "shingles"])

    return docs.mapInArrow(run, "id bigint, shingles binary")


def verified(pairs: DataFrame, percent: int) -> DataFrame:
    """Links (node, to) of the pairs (a, b, set_a, set_b) whose sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch.column("set_a"), batch.column("set_b"))
            keep = [similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in pair), percent) for pair in pairs]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_())).rename_columns(["node", "to"])

    return pairs.select("a", "b", "set_a", "set_b").mapInArrow(run, "node bigint, to bigint")


def _links(pairs: DataFrame, signs: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Verified links (node, to) among pairs (a, b)."""
    for side in "ab":
        pairs = pairs.join(signs.select(F.col("id").alias(side), F.col("signature").alias(f"signature_{side}")), side)
    left = survivors(pairs, percent / 100, miss)
    for side in "ab":
        left = left.join(sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    return verified(left, percent)


def _family_links(members: DataFrame, sets: DataFrame, percent: int, miss: float) -> DataFrame:
    """Links (node, to) between the parts of each family: members has family, id, part, signature, n_shingles."""
    limits = least_matches(percent / 100, miss)
    cuts = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("cuts"))
    cut = members.join(cuts, "family").join(sets, "id").withColumn("cut", F.pmod(F.xxhash64("id"), F.col("cuts")).cast("int"))
    # a block has two cuts of a family; each cut meets every other, and itself
    blocks = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    blocks = blocks.withColumns({"low": F.least("cut", "other"), "high": F.greatest("cut", "other")})

    def compare(table: pa.Table) -> pa.Table:
        ids, parts, cuts = (table[c].to_numpy() for c in ("id", "part", "cut"))
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), "<u4").reshape(-1, HASHES)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        across = table["low"][0] != table["high"][0]
        names, parts, sizes = np.unique(parts, return_inverse=True, return_counts=True)
        largest = sizes.argmax()
        found = []
        for i in np.flatnonzero(parts != largest):
            # pairs outside the largest part are met from both sides; one is enough
            others = np.flatnonzero((parts != parts[i]) & ((parts == largest) | (ids > ids[i])) & ((cuts != cuts[i]) | (not across)))
            met = set()
            for j in others[plausible(signs[others], signs[i : i + 1], limits)]:
                if parts[j] not in met and similar(sets[i], sets[j], percent):
                    met.add(parts[j])
                    found.append((ids[i], ids[j]))
        return pa.table(np.array(found, np.int64).reshape(-1, 2).T.tolist(), pa.schema([("node", pa.int64()), ("to", pa.int64())]))

    return blocks.select("family", "low", "high", "cut", "id", "part", "signature", "shingles").groupBy("family", "low", "high").applyInArrow(compare, "node bigint, to bigint")


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-5) -> DataFrame:
    """Columns doc_id, n_shingles, component_id (the smallest doc_id reachable by links), kept.

    Two documents are linked if 100 * intersection >= `percent` * union of their shingle sets.
    One row for each row of `docs` (integer `doc_id`, `text`). Texts that are null, empty or
    without words are linked with nothing. Rows that share an id are nodes of one name. A row
    without an id has no component and is kept.
    """
    signed = write_table(signatures(docs), "near_dedup_signatures")
    classes = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
    # equal sets have equal signatures
    classes = write_table(classes.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "near_dedup_classes")
    bands = classes.select(
        "id",
        F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * (4 * BAND_ROWS) + 1, F.lit(4 * BAND_ROWS))))).alias("band"),
    )
    bands = write_table(bands, "near_dedup_bands")
    shared = bands.groupBy("band").agg(F.count("*").alias("members"), F.min("id").alias("leader")).where("members > 1")
    buckets = write_table(bands.join(shared, "band"), "near_dedup_buckets")

    met = write_table(buckets.select("id").distinct(), "near_dedup_met")
    signs = signed.withColumnRenamed("doc_id", "id").where("set_key IS NOT NULL").join(met, "id", "left_semi").select("id", "signature", "n_shingles")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").join(met, "id", "left_semi")
    sets = write_table(full_sets(texts).where("octet_length(shingles) > 0"), "near_dedup_sets")

    pairs = buckets.where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    parts = connected_components(_links(pairs, signs, sets, percent, miss))
    part = F.coalesce("component", "id").alias("part")
    placed = buckets.where("members > 2").join(parts.withColumnRenamed("node", "id"), "id", "left").select("band", "leader", "id", part)
    mixed = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    open_buckets = write_table(placed.join(mixed.select("band"), "band", "left_semi").select("leader", "id", "part").distinct(), "near_dedup_open")
    if not open_buckets.isEmpty():
        families = connected_components(open_buckets.select(F.col("leader").alias("to"), F.col("id").alias("node")))
        members = open_buckets.select("id", "part").distinct().join(families.withColumnRenamed("node", "id"), "id", "left")
        members = members.select("id", "part", F.coalesce("component", "id").alias("family")).join(signs, "id")
        more = _family_links(members, sets, percent, miss)
        parts = connected_components(parts.select("node", F.col("component").alias("to")).unionByName(more))

    found = classes.join(parts.withColumnRenamed("node", "id"), "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return signed.join(found, "set_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept")
    )
