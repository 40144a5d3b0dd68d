"""Cutting Arrow batches into bounded blocks and texts into words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that one step of a vectorised operator holds at a time.
BLOCK_BYTES = 4 << 20


def blocks(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most ``max_bytes`` in ``column``; a longer value gets its own slice.

    Arrow's allocator keeps what earlier slices used; it is given back, as
    several workers share an executor's memory.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            pa.default_memory_pool().release_unused()
            yield batch.slice(start, stop - start)
            start = stop


def as_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every value; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than the six ASCII white-space characters."""
    return text.split()


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values' bytes end to end, and the offset of each value plus the end of the last."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if column.offset or column.null_count:
        column = pa.concat_arrays([column])
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Arrow values over ``data`` without copying it; value i spans offsets i to i + 1."""
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(data)]
    )
