"""Texts of Arrow batches as one byte array, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer text makes a slice of its own.
SLICE_BYTES = 2_000_000


def text_slices(batches: Iterator[pa.RecordBatch], text: int, limit: int = SLICE_BYTES
                ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, offsets)``: row ``i`` has the bytes ``data[offsets[i]:offsets[i + 1]]``.

    ``text`` is the position of the text column; a null text counts as empty.
    """
    for batch in batches:
        column = pc.fill_null(batch.column(text).cast(pa.large_binary()), b"")
        ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        values = column.buffers()[2]
        data = np.frombuffer(values, dtype=np.uint8) if values else np.zeros(0, np.uint8)
        row = 0
        while row < batch.num_rows:
            last = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1)
            yield batch.slice(row, last - row), data[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
            row = last


def chunk_starts(offsets: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of chunks every ``stride`` bytes of each text, and the text of each; empty texts have none."""
    counts = -(-np.diff(offsets) // stride)
    owner = np.repeat(np.arange(len(counts)), counts)
    first = np.cumsum(counts) - counts
    return offsets[owner] + (np.arange(len(owner)) - first[owner]) * stride, owner


def cut_chunks(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Chunks of ``size`` bytes as columns, filled up with zero bytes after ``ends``."""
    at = starts + np.arange(size)[:, None]
    return np.where(at < ends, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)
