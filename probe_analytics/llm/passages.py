"""Passages that occur more than once, found with an FM-index per shard and removed.

A passage is a run of at least `length` words. Searching every document in an index of every
shard would cost documents times shards, so windows of `length` words are sent to shards by
content: of the short grams in a window, the one with the least hash is its anchor, and equal
windows have equal anchors. Anchors found only once are dropped first, as narrow rows. What is
left is cut into pieces, each a run of windows with one anchor; pieces meet by anchor, an index
is built for some thousand of them at a time, and all pieces of the shard are searched in it.

An anchor with more than `crowded` places sends each of its windows on its own, by a hash of the
whole window, so no group of different pieces grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from probe_analytics.llm.batches import text_blocks
from probe_analytics.llm.fm_index import repeated_runs
from probe_analytics.llm.wordhash import mixed, sequences, utf8, words_of
from probe_analytics.sources.sinks import write_table

ANCHOR_WORDS = 12
#: Words in one index; it ends with the anchor that passes this.
INDEX_WORDS = 200_000
EMPTY = np.zeros(0, np.int64)


def anchors(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The gram hashes of a text, and for each window of `length` words where its anchor begins."""
    size = min(ANCHOR_WORDS, length)
    grams = sequences(words, size)
    span = length - size + 1
    if len(grams) < span:
        return grams, EMPTY
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    return grams, np.arange(len(views)) + views.argmin(1)


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words, _, _, first = words_of(block.column("text"))
                ids, names, places = [], [], []
                for i, (start, end) in enumerate(zip(first[:-1], first[1:])):
                    grams, at = anchors(words[start:end], length)
                    at = np.unique(at)
                    ids.append(np.full(len(at), i))
                    names.append(grams[at].view(np.int64))
                    places.append(at)
                row = np.concatenate([EMPTY, *ids])
                yield pa.RecordBatch.from_arrays(
                    [*(block.column(c).take(pa.array(row)) for c in ("id", "text_key")), pa.array(np.concatenate([EMPTY, *names])), pa.array(np.concatenate([EMPTY, *places]), pa.int32())],
                    ["id", "text_key", "anchor", "place"],
                )

    return docs.select("id", "text_key", "text").mapInArrow(run, "id bigint, text_key bigint, anchor bigint, place int")


def _with_candidates(docs: DataFrame, keep_text: bool) -> DataFrame:
    """Texts without repeated anchors get their result here; the others keep their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                clean = [p is None for p in block.column("places").to_pylist()]
                texts = [t or "" for t in block.column("text").to_pylist()]
                split = [t.encode().split() if c else None for t, c in zip(texts, clean)]
                kept = [None if w is None else b" ".join(w) for w in split]
                columns = [
                    *(block.column(c) for c in ("doc_id", "id", "text_key", "places")),
                    pa.array([None if c else t for t, c in zip(texts, clean)], pa.string()),
                    pa.array([None if w is None else len(w) for w in split], pa.int64()),
                    pa.array([None if k is None else sha256(k).hexdigest() for k in kept], pa.string()),
                    pa.array(kept if keep_text else [None] * len(kept), pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "id", "text_key", "places", "text", "n_words", "kept_sha256", "kept_text"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "id", "text_key", "places", "text").mapInArrow(
        run, f"doc_id {ids}, id bigint, text_key bigint, places array<int>, text string, n_words bigint, kept_sha256 string, kept_text string"
    )


def _pieces(texts: DataFrame, length: int) -> DataFrame:
    """Columns id, text_key, start (of the piece in the text), anchor, piece (its words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch, "text"):
                words, begins, ends, first = words_of(block.column("text"))
                raw = utf8(block.column("text"))[0].tobytes()
                rows, starts, names, pieces = [], [], [], []
                for i, places in enumerate(block.column("places").to_pylist()):
                    low, high = first[i], first[i + 1]
                    grams, at = anchors(words[low:high], length)
                    if not len(at):
                        continue
                    places = np.array(places)
                    alone = np.isin(at, -1 - places[places < 0])  # windows of crowded anchors
                    turn = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | alone[1:]))
                    last = np.append(turn[1:], len(at)) - 1
                    use = np.isin(at[turn], places) | alone[turn]
                    whole = mixed(sequences(words[low:high], length) ^ np.uint64(length)) if alone.any() else grams
                    for a, b in zip(turn[use].tolist(), last[use].tolist()):
                        rows.append(i)
                        starts.append(a)
                        names.append(whole[a] if alone[a] else grams[at[a]])
                        pieces.append(b" ".join(raw[begins[low + a] : ends[low + b + length - 1]].split()))
                take = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [block.column("id").take(take), block.column("text_key").take(take), pa.array(starts, pa.int32()), pa.array(np.array(names, np.uint64).view(np.int64)), pa.array(pieces, pa.binary()).cast(pa.string())],
                    ["id", "text_key", "start", "anchor", "piece"],
                )

    return texts.select("id", "text_key", "text", "places").mapInArrow(run, "id bigint, text_key bigint, start int, anchor bigint, piece string")


def _searched(pieces: DataFrame, length: int) -> DataFrame:
    """Columns anchor, key, found (bits of the words in repeated runs) for each distinct piece.

    `pieces` (anchor, piece, key, copies) has all pieces of an anchor together, in order.
    """

    def search(anchor: np.ndarray, piece: pa.Array, key: np.ndarray, copies: np.ndarray) -> pa.RecordBatch:
        words, _, _, first = words_of(piece)
        numbers = np.unique(words, return_inverse=True)[1] + 1
        lengths = np.diff(first)
        found = (np.uint64(1) << lengths.astype(np.uint64)) - np.uint64(1)  # all of a piece that is there twice
        single = np.flatnonzero(copies == 1)
        found[single] = repeated_runs(numbers, lengths, single, length)
        return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(key), pa.array(found.view(np.int64))], ["anchor", "key", "found"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            waiting.append(batch)
            size += batch.num_rows * length
            if size >= INDEX_WORDS:
                table = pa.Table.from_batches(waiting).combine_chunks()
                anchor = table["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                if cut:
                    yield from index(table.slice(0, cut))
                waiting, size = table.slice(cut).to_batches(), (len(table) - cut) * length
        if waiting:
            yield from index(pa.Table.from_batches(waiting))

    def index(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor = table["anchor"].to_numpy()
        step = INDEX_WORDS // length
        start = 0
        while start < len(anchor):
            stop = int(np.searchsorted(anchor, anchor[min(start + step, len(anchor)) - 1], side="right"))
            part = table.slice(start, stop - start).combine_chunks()
            yield search(part["anchor"].to_numpy(), part["piece"].combine_chunks(), part["key"].to_numpy(), part["copies"].to_numpy())
            start = stop

    return pieces.select("anchor", "piece", "key", "copies").mapInArrow(run, "anchor bigint, key bigint, found bigint")


def _removed(texts: DataFrame, keep_text: bool) -> DataFrame:
    """Results of texts with `spans` (start, found): bits of the words to remove from each start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, gone, digests, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                words = (text.as_py() or "").encode().split()
                keep = np.ones(len(words) + 64, bool)
                for span in spans.as_py() or ():
                    bits = np.unpackbits(np.array([span["found"]], "<i8").view(np.uint8), bitorder="little").astype(bool)
                    keep[span["start"] : span["start"] + 64] &= ~bits
                left = [words[i] for i in np.flatnonzero(keep[: len(words)])]
                counts.append(len(words))
                gone.append(len(words) - len(left))
                joined = b" ".join(left)
                digests.append(sha256(joined).hexdigest())
                kept.append(joined if keep_text else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(gone, pa.int64()), pa.array(digests, pa.string()), pa.array(kept, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    ids = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "spans").mapInArrow(run, f"doc_id {ids}, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")


def remove_repeated_passages(docs: DataFrame, length: int = 35, keep_text: bool = True, crowded: int = 100_000) -> DataFrame:
    """Columns doc_id, n_words, n_removed, kept_sha256, kept_text: one row for each row of `docs`.

    Words are runs of bytes other than space and U+0009 to U+000D. A word is removed if a window
    of `length` consecutive words that covers it begins at any other place too, in the same text
    or another; all copies go. The kept words are joined by one space (`kept_text` is null
    without `keep_text`). Null and empty texts have no words; ids may be null or repeated.
    `length` is 13 to 37, as the words of a piece are told by the bits of one number.
    """
    if not ANCHOR_WORDS < length <= 37:
        raise ValueError("length must be 13 to 37")
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-1)).alias("id"), F.xxhash64("text").alias("text_key"))
    places = write_table(_anchor_rows(docs, length), "passage_anchors")
    repeated = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    place = F.when(F.col("n") > crowded, -1 - F.col("place")).otherwise(F.col("place"))
    candidates = places.join(repeated, "anchor").groupBy("id", "text_key").agg(F.collect_set(place).alias("places"))
    joined = docs.join(candidates, ["id", "text_key"], "left")
    first = write_table(_with_candidates(joined, keep_text), "passage_candidates")

    texts = first.where("text IS NOT NULL")
    pieces = write_table(_pieces(texts, length).withColumn("key", F.xxhash64("piece")), "passage_pieces")
    distinct = pieces.groupBy("anchor", "piece", "key").agg(F.count("*").alias("copies"))
    found = _searched(distinct.repartition("anchor").sortWithinPartitions("anchor"), length).where("found <> 0")
    spans = (
        pieces.select("id", "text_key", "start", "anchor", "key").join(found, ["anchor", "key"])
        .groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "found")).alias("spans"))
    )
    dirty = _removed(texts.join(spans, ["id", "text_key"], "left"), keep_text)
    clean = first.where("text IS NULL").select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_removed"), "kept_sha256", "kept_text")
    return clean.unionByName(dirty)
