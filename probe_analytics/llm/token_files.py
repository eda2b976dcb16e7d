"""Token ids of a corpus as ORC files in the order of document ids.

Documents are dealt out by ranges of their id and sorted, then encoded, so each file holds one
range and each stripe a narrow part of it. ORC stores the ids with integer run-length encoding;
row indexes and Bloom filters on `doc_id` let a reader skip stripes and row groups that can't
hold the documents it looks for, and stripes are read in parallel.

Columns of the files: `doc_id`, `part` (number of the file's range), `part_start` (ids of the
range before this document), `n_tokens` and `ids`.
"""

from __future__ import annotations

import json
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from probe_analytics.llm.batches import text_blocks, texts_of
from probe_analytics.llm.bpe import SPACES, WORDS, byte_letters, chunks_of

#: Pieces in each half of a worker's store of known ids (see RecentIds); about 200 bytes each.
RECENT_PIECES = 500_000
STRIPE_BYTES = 64 << 20
ROWS_PER_INDEX_ENTRY = 1000
FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens int, ids array<int>"


class RecentIds(dict):
    """Ids (bytes) by piece of text; what was not asked for lately is forgotten.

    A full store becomes the older one, from which pieces that are asked for again move back.
    """

    def __init__(self, encode) -> None:
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            ids = self.encode(piece)
        if len(self) >= RECENT_PIECES:
            self.older = dict(self)
            self.clear()
        self[piece] = ids
        return ids


class WordEncoder:
    """Encodes texts with the BPE model of a `tokenizers` file whose words never cross white space.

    Such a tokenizer gives a text the ids of its chunks between white space, one after the other,
    and a chunk those of its words, so the model sees each distinct word once. Texts with one of the
    tokenizer's own special tokens go through the whole tokenizer. A broadcast encoder stays in a
    Python worker from task to task, and so does what it knows.
    """

    def __init__(self, spec: str) -> None:
        self.spec = spec
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t["content"] for t in json.loads(spec)["added_tokens"]]
        self.words = regex.compile(WORDS)
        self.letters = dict(enumerate(byte_letters()))
        self.packed = {i: struct.pack("<I", i) for i in self.tokenizer.get_vocab().values()}
        self.ids = RecentIds(self.encode_chunk)

    def __reduce__(self) -> tuple:
        return WordEncoder, (self.spec,)

    def encode_word(self, word: str) -> bytes:
        if not (word.isascii() and word.isprintable()):  # other bytes have letters of their own
            word = word.encode().decode("latin-1").translate(self.letters)
        return b"".join([self.packed[token.id] for token in self.model.tokenize(word)])

    def encode_chunk(self, chunk: str) -> bytes:
        words = [chunk] if chunk.isalpha() else self.words.findall(chunk)
        return self.encode_word(chunk) if words == [chunk] else b"".join([self.ids[w] for w in words])

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if any(t in text for t in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if not text.isascii():
            # lower case of a sigma doesn't depend on its place in a word here
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return b"".join(map(self.ids.__getitem__, chunks_of(text.lower())))


def write_token_files(docs: DataFrame, path: str, spec: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) and write the ids, each document's followed by `end_id`, as ORC files.

    `spec` is the content of the tokenizer's JSON file, see WordEncoder. A null text counts as
    empty and has its end id only. Rows without a `doc_id` come first; rows that share one keep
    their own ids, in an order set by a hash of the text. No documents give files without rows.
    Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(spec))
    end = np.uint32(end_id).astype("<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = shared.value, 0
        for batch in batches:
            for block in text_blocks(batch, "text"):
                ids = [encoder.encode(t) + end for t in texts_of(block)]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                starts, sizes = pa.array(before + ends[:-1], pa.int64()), pa.array(np.diff(ends), pa.int32())
                before += int(ends[-1])
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), starts, sizes, lists], ["doc_id", "part_start", "n_tokens", "ids"])

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = ordered.mapInArrow(run, "doc_id bigint, part_start bigint, n_tokens int, ids array<int>")
    columns = [F.spark_partition_id().alias(c) if c == "part" else c for c in ("doc_id", "part", "part_start", "n_tokens", "ids")]
    options = {
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": "0.01",
        "orc.create.index": "true",
        "orc.row.index.stride": ROWS_PER_INDEX_ENTRY,
        "orc.stripe.size": STRIPE_BYTES,
    }
    encoded.select(columns).write.options(**options).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Columns doc_id, start, n_tokens, ids of all documents, `start` being the ids of all documents before.

    A filter on `doc_id` reaches the files' statistics and Bloom filters.
    """
    files = spark.read.schema(FILE_SCHEMA).orc(path)
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row for each file
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(starts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids")


def id_checksums(tokens: DataFrame) -> DataFrame:
    """Replaces `ids` of `read_token_files` by `ids_crc32`: CRC-32 of the ids as little-endian 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = lists.offsets.to_numpy() * 4
            raw = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = pa.array([zlib.crc32(raw[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], sums], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.select("doc_id", "start", "n_tokens", "ids").mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
