"""64-bit hashes of the words of many texts at once.

Words are runs of bytes other than space and U+0009 to U+000D. A word's hash is a polynomial
over its bytes, each replaced by a fixed random number, taken as the difference of two prefix
sums, so the cost doesn't depend on how long words are.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: The inverse of BASE modulo 2^64.
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
#: The same numbers for A-Z as for a-z.
FOLDED = LETTERS.copy()
FOLDED[ord("A") : ord("Z") + 1] = LETTERS[ord("a") : ord("z") + 1]


@lru_cache(2)
def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and where each text begins (and the last one ends)."""
    column = column.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def words_of(column: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end byte of each word, and the number of words before each text.

    `fold_case` treats A-Z as a-z.
    """
    raw, offsets = utf8(column)
    inside = ~SPACE[raw]
    before = np.empty(len(raw) + 1, bool)
    before[0], before[1:] = False, inside
    before[offsets] = False  # a text's first byte begins a word even if the text before ends in one
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.append(inside, False)
    after[offsets] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    n = 1 << max(10, len(raw)).bit_length()
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum((FOLDED if fold_case else LETTERS)[raw] * powers(n, int(BASE))[: len(raw)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(n, int(INVERSE))[starts])
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def sequences(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of `length` consecutive words (fewer words: none)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * BASE + words[i : i + n]
    return mixed(total)
