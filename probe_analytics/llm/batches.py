"""Helpers for functions that work on Arrow batches of texts inside a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def text_blocks(batch: pa.RecordBatch, column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with at most `most` bytes of text each, or a single longer row.

    Temporary arrays of a task then stay in proportion to a block, not to an Arrow batch.
    """
    sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of a batch, null as empty."""
    return [t or "" for t in batch.column(column).to_pylist()]


class Recent(dict):
    """What a worker has worked out lately, in two halves of at most `most` entries each.

    A full half becomes the older one, which is forgotten when the next one is full; what is
    asked for again moves back.
    """

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.older = most, {}

    def unknown(self, keys: set) -> list:
        """Those keys that have to be worked out; the others are in the newer half from now on."""
        if len(self) + len(keys) > self.most:
            self.older = dict(self)
            self.clear()
        found = {k: self.older[k] for k in keys - self.keys() if k in self.older}
        self.update(found)
        return [k for k in keys if k not in self]
