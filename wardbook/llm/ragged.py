"""Utilities for ragged arrays, stored as a flat values array plus row offsets.

Offsets follow the Arrow convention: they start at 0 and end with the total length. This allows
zero-copy conversion between a binary column and a pair of NumPy arrays.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = np.cumsum(lengths, dtype=np.int64)
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit accumulator. Empty rows sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    totals[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows], dtype=dtype)
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return offsets that group each run of equal elements into a row."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2].copy(), edges[1::2].copy()


def is_in(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Test whether each value is in ``members``. Much faster than ``np.isin`` on wide integers."""
    members = np.sort(members)
    return np.searchsorted(members, values, "right") > np.searchsorted(members, values)


def whole(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Convert a binary column to a read-only array of ``dtype`` values and its row offsets."""
    column = whole(column).cast(pa.large_binary())
    if len(column) == 0:
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary column from flat values and row offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list column from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def portions(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Yield row slices of at most ``size`` elements. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def windows(offsets: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """For each chunk of ``size`` elements, yield the rows it overlaps and their clipped offsets."""
    for start in range(0, offsets[-1], size):
        stop = min(start + size, offsets[-1])
        start_row = np.searchsorted(offsets, start, "right") - 1
        end_row = np.searchsorted(offsets, stop)
        yield slice(start_row, end_row), np.clip(
            offsets[start_row : end_row + 1], start, stop
        )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of a binary column, or a single row."""
    for batch in batches:
        for rows in portions(unpack(batch[column])[1], max_bytes):
            yield batch[rows]
