"""BPE encoding and decoding with a segment tree over adjacent pair ranks.

A word starts as one symbol per byte. The leaves of its segment tree hold the merge rank of
each pair of neighbours, joined with the pair's position, so the root is the leftmost pair of
lowest rank. A merge changes three leaves, each repaired up to the root in logarithmic time,
until no pair can be merged. Trees of many words of similar length are rows of one array and
take each step together.

The vocabulary is a `tokenizers` JSON file of the kind with word ends (`</w>`), lower case and
no decoder: texts are normalised to NFC, white space runs become one space, letters become
lower case, and decoding joins the tokens' strings with spaces. It is read on the driver (it
has a fixed size) and sent to the tasks.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from probe_analytics.llm.batches import Recent, text_blocks, texts_of

WORD_END = "</w>"
SPACES = r"\t-\r\x20\x85\xa0  -     　"
WORDS = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACES}\p{{L}}\p{{N}}]+"
#: Chunks in each half of a worker's store, about 200 bytes each with their ids.
KNOWN_CHUNKS = 150_000
#: Bytes of text that are encoded together.
ENCODED_BYTES = 1 << 20
#: Leaves of the segment trees that are merged together.
TREE_LEAVES = 1 << 16
NO_PAIR = np.iinfo(np.int64).max


def chunks_of(text: str) -> list[str]:
    """What stands between white space. Python's own split also cuts at U+001C to U+001F."""
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return regex.split(f"[{SPACES}]+", text)
    return text.split()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, merges in order of rank, and the special tokens found in raw text."""

    tokens: tuple[str, ...]
    merges: tuple[tuple[str, str], ...]
    special: tuple[tuple[str, int], ...]

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ids = spec["model"]["vocab"] | special
        tokens = [""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            tokens[i] = token
        merges = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"])
        return cls(tuple(tokens), tuple(merges), tuple(special.items()))


@dataclass
class Codec:
    """Encodes texts with a vocabulary.

    A broadcast codec stays in a Python worker from task to task, and so does what it knows.
    """

    vocabulary: Vocabulary

    def __post_init__(self) -> None:
        ids = {t: i for i, t in enumerate(self.vocabulary.tokens)}
        self.size = len(ids) + 1
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + WORD_END] for x in letters], np.int64)
        pairs = np.array([ids[a] * self.size + ids[b] for a, b in self.vocabulary.merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], NO_PAIR), np.append(order, 0)
        self.merged = np.array([ids[a + b] for a, b in self.vocabulary.merges], np.int64)
        self.known = Recent(KNOWN_CHUNKS)

    @cached_property
    def special(self) -> dict[str, bytes]:
        return {t: np.uint32(i).astype("<u4").tobytes() for t, i in self.vocabulary.special}

    @cached_property
    def token_array(self) -> np.ndarray:
        return np.array(self.vocabulary.tokens, object)

    def leaf(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Rank and position of the pairs (left, right), or NO_PAIR where they don't merge."""
        key = left * self.size + right
        found = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[found] == key) & (left >= 0) & (right >= 0), self.ranks[found] * width + at, NO_PAIR)

    def merge(self, words: list[bytes], width: int) -> list[bytes]:
        """Ids of words of at most `width` bytes (a power of two), as little-endian 32-bit integers."""
        n = len(words)
        length = np.fromiter(map(len, words), np.int64, n)
        row = np.repeat(np.arange(n), length)
        at = np.arange(len(row)) - np.repeat(np.cumsum(length) - length, length)
        raw = np.frombuffer(b"".join(words), np.uint8)
        # one column more than the width: it stands for "no neighbour" on either side
        symbol = np.full((n, width + 1), -1, np.int64)
        symbol[row, at] = np.where(at == length[row] - 1, self.last[raw], self.inner[raw])
        after = np.minimum(np.tile(np.arange(1, width + 2), (n, 1)), width)
        after = np.where(after < length[:, None], after, width)
        before = np.tile(np.arange(-1, width), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), NO_PAIR, np.int64)
        tree[:, width:] = self.leaf(symbol[:, :-1], symbol[:, 1:], np.arange(width), width)
        level = width // 2
        while level:
            tree[:, level : 2 * level] = tree[:, 2 * level : 4 * level].reshape(n, level, 2).min(2)
            level //= 2
        live = np.flatnonzero(tree[:, 1] != NO_PAIR)
        while len(live):
            root = tree[live, 1]
            left = root % width
            gone = after[live, left]
            right, previous = after[live, gone], before[live, left]
            new = self.merged[root // width]
            symbol[live, left], symbol[live, gone] = new, -1
            after[live, left], before[live, right] = right, left
            tree[live, width + left] = self.leaf(new, symbol[live, right], left, width)
            tree[live, width + gone] = NO_PAIR
            has = previous < width
            tree[live[has], width + previous[has]] = self.leaf(symbol[live, previous], new, previous, width)[has]
            rows = np.concatenate([live, live, live[has]])
            node = np.concatenate([left, gone, previous[has]]) + width
            while node[0] > 1:
                node = node // 2
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            live = live[tree[live, 1] != NO_PAIR]
        kept = symbol[:, :width] >= 0
        ids = symbol[:, :width][kept].astype("<u4").tobytes()
        ends = np.cumsum(kept.sum(1)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks (what stands between white space) that are not known yet.

        A chunk may hold several words; words of similar length are encoded together.
        """
        new = {chunk: self.words(chunk) for chunk in self.known.unknown(chunks)}
        by_width: dict[int, list[bytes]] = {}
        for word in {w for words in new.values() for w in words}:
            by_width.setdefault(max(2, 1 << (len(word) - 1).bit_length()), []).append(word)
        ids: dict[bytes, bytes] = {}
        for width, same in by_width.items():
            step = max(1, TREE_LEAVES // width)
            for i in range(0, len(same), step):
                ids.update(zip(same[i : i + step], self.merge(same[i : i + step], width)))
        self.known.update((chunk, b"".join([ids[w] for w in words])) for chunk, words in new.items())

    def words(self, chunk: str) -> list[bytes]:
        # lower case of a sigma doesn't depend on its place in a word here
        chunk = chunk.replace("\N{GREEK CAPITAL LETTER SIGMA}", "\N{GREEK SMALL LETTER SIGMA}")
        return [w.encode() for w in self.pattern.findall(unicodedata.normalize("NFC", chunk).lower())]

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(WORDS)

    @cached_property
    def specials(self) -> regex.Pattern:
        return regex.compile("(" + "|".join(regex.escape(t) for t in self.special) + ")")

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        parts = []
        for text in texts:
            # special tokens are found in the raw text and stand at odd places
            pieces = self.specials.split(text) if self.special and "<" in text else [text]
            parts.append([chunks_of(p) if i % 2 == 0 else p for i, p in enumerate(pieces)])
        self.learn({c for text in parts for chunks in text[::2] for c in chunks})
        known = self.known
        return [b"".join([b"".join([known[c] for c in p]) if i % 2 == 0 else self.special[p] for i, p in enumerate(text)]) for text in parts]

    def decode(self, ids: bytes) -> str:
        return " ".join(self.token_array[np.frombuffer(ids, "<u4")])


def encode(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns: the id column, `ids` (binary: token ids as little-endian unsigned 32-bit integers).

    One row for each row of `docs`, whole texts of any length. A null or empty text has no ids;
    ids may be null or repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for block in text_blocks(batch, text_column, ENCODED_BYTES):
                ids = codec.encode(texts_of(block, text_column))
                yield pa.RecordBatch.from_arrays([block.column(id_column), pa.array(ids, pa.binary())], [id_column, "ids"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column).mapInArrow(run, f"`{id_column}` {kind}, ids binary")


def decode(encoded: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id") -> DataFrame:
    """Columns: the id column, `ids`, `decoded` (the tokens' strings joined by spaces; null ids: empty)."""
    shared = encoded.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            for block in text_blocks(batch, "ids"):
                texts = [codec.decode(x or b"") for x in block.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array(texts, pa.string())], [id_column, "ids", "decoded"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, "ids").mapInArrow(run, f"`{id_column}` {kind}, ids binary, decoded string")
