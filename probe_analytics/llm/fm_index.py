"""A compressed full-text index over word numbers, searched for many patterns at once.

The Burrows-Wheeler transform of the indexed runs of words is held in a wavelet tree: one
packed bit vector for each bit of a word's number, with a count before each 64 bits. A step of
backward search costs two ranks on every level, whatever the size of the index.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    def __init__(self, bits: np.ndarray) -> None:
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.zeros(len(self.words), np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class FMIndex:
    """Counts runs of up to `depth` words in a text of word numbers, where 0 ends each piece."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        order = self._suffixes(text, depth)
        turned = text[order - 1]
        self.first = np.append(0, np.cumsum(np.bincount(text)))
        self.levels: list[tuple[int, int, BitVector]] = []
        start = np.zeros(len(self.first) - 1, np.int64)
        numbers = np.arange(len(start))
        for shift in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (turned >> shift & 1).astype(bool)
            level = (shift, int(len(ones) - ones.sum()), BitVector(ones))
            self.levels.append(level)
            start = self._down(level, numbers, start)
            turned = np.concatenate([turned[~ones], turned[ones]])
        self.start = start  # where each number's run begins below the last level

    @staticmethod
    def _suffixes(text: np.ndarray, depth: int) -> np.ndarray:
        """Suffixes in the order of their first `depth` numbers or more; enough to count runs of that length."""
        rank, step = text.astype(np.int64), 1
        while True:
            after = np.append(rank[step:], np.zeros(min(step, len(rank)), np.int64))
            key = rank * (int(rank.max()) + 1) + after
            order = np.argsort(key, kind="stable")
            step *= 2
            if step > depth:
                return order
            sorted_ = key[order]
            rank = np.empty(len(text), np.int64)
            rank[order] = np.cumsum(np.append(0, sorted_[1:] != sorted_[:-1]))

    @staticmethod
    def _down(level: tuple[int, int, BitVector], numbers: np.ndarray, at: np.ndarray) -> np.ndarray:
        shift, zeros, bits = level
        ones = bits.rank(at)
        return np.where(numbers >> shift & 1, zeros + ones, at - ones)

    def extend(self, numbers: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that begin with a number and go on as those from `low` to `high` do."""
        both, at = np.concatenate([numbers, numbers]), np.concatenate([low, high])
        for level in self.levels:
            at = self._down(level, both, at)
        at = at - self.start[both] + self.first[both]
        return at[: len(low)], at[len(low) :]


def repeated_runs(pieces: np.ndarray, lengths: np.ndarray, asked: np.ndarray, least: int) -> np.ndarray:
    """For each asked piece, a bit for every word inside a run of `least` words found twice or more.

    `pieces` holds the word numbers (from 1) of all pieces, one after the other; pieces have 63
    words at most. Matching statistics from right to left: a search goes left while what it has
    read occurs again. Where it stops, no longer run ending there repeats, so the next search
    begins one word further left.
    """
    starts = np.cumsum(lengths) - lengths
    text = np.zeros(len(pieces) + len(lengths), np.int64)
    text[np.arange(len(pieces)) + np.repeat(np.arange(len(lengths)), lengths)] = pieces
    index = FMIndex(text, int(lengths.max(initial=1)))
    found = np.zeros(len(asked), np.uint64)
    lane = np.arange(len(asked))
    begin, end = starts[asked], lengths[asked].copy()
    at, low, high = end.copy(), np.zeros(len(asked), np.int64), np.full(len(asked), len(text), np.int64)
    while len(lane):
        more = at > 0
        word = pieces[begin + np.maximum(at - 1, 0)]
        new_low, new_high = index.extend(word, low, high)
        more &= new_high - new_low > 1
        at = at - more
        stop = ~more
        long = stop & (end - at >= least)
        one = np.uint64(1)
        found[lane[long]] |= (one << end[long].astype(np.uint64)) - (one << at[long].astype(np.uint64))
        # runs that begin at or before the word that stopped the search, and end before this one's end
        end = np.where(stop, np.minimum(end - 1, at - 1 + least), end)
        at = np.where(stop, end, at)
        low, high = np.where(stop, 0, new_low), np.where(stop, len(text), new_high)
        live = end >= least
        lane, begin, end, at, low, high = (x[live] for x in (lane, begin, end, at, low, high))
    return found
