"""Record boundary detection for CSV splits (byte ranges) with multiline quoted fields.

Whether a line ends a record depends on whether it starts inside quotes, and therefore on all
preceding lines. However, any sequence of lines just maps one boolean quote state to another. Each
split therefore first computes its end state for both possible start states, and a prefix scan over
these *transitions* gives its actual start state (Ge et al., "Speculative distributed CSV data
parsing", 2019).

A line belongs to the split in which it starts, and a record to the split of its first line. A
compressed file is a single split, as it can only be read from the beginning.
"""

from __future__ import annotations

import bz2
import csv
import gzip
import io
import re
import sys
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from wardbook.sources.file_tasks import FileSystemCache

# Pickle this module by value, so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 1 << 20
DECOMPRESSORS = {"bz2": bz2.open, "gz": gzip.open}

# ``labels`` holds the partition values from a file's path, as in ``year=2021``.
_FILE_FIELDS = {"uri": pa.string(), "labels": pa.list_(pa.string())}
_END_STATE_FIELDS = {"from_outside": pa.bool_(), "from_inside": pa.bool_()}
TRANSITION_SCHEMA = pa.schema(
    _FILE_FIELDS | {"start": pa.int64(), "end": pa.int64()} | _END_STATE_FIELDS
)
BLOCK_SCHEMA = pa.schema(
    _FILE_FIELDS | {"block_no": pa.int64(), "records": pa.list_(pa.binary())}
)

# Only a leading quote opens a quoted field, so the inch mark in 5" nail is a literal character.
_QUOTED_TEXT_PATTERN = '(?:[^"]|"")*'
_UNQUOTED_TEXT_PATTERN = '(?:[^",][^,]*)?'
_COMPLETE_CELLS_PATTERN = f'(?:(?:"{_QUOTED_TEXT_PATTERN}")?{_UNQUOTED_TEXT_PATTERN},)*'

# Match lines that end inside quotes: first for lines that start outside quotes, then inside.
_ENDS_IN_QUOTES_PATTERNS = (
    rf'^{_COMPLETE_CELLS_PATTERN}"{_QUOTED_TEXT_PATTERN}\z',
    rf'^(?:{_QUOTED_TEXT_PATTERN}"{_UNQUOTED_TEXT_PATTERN},{_COMPLETE_CELLS_PATTERN}")?{_QUOTED_TEXT_PATTERN}\z',
)


def _apply_transitions(
    from_outside: np.ndarray, from_inside: np.ndarray, inside: bool
) -> np.ndarray:
    """Return the quote state after each transition, starting from ``inside``.

    A transition whose two end states are equal resets the state; the others preserve or toggle it.
    """
    toggle_parity = np.logical_xor.accumulate(
        np.append(False, from_outside & ~from_inside)
    )
    resets = np.append(True, from_outside == from_inside)
    last_reset = np.maximum.accumulate(np.arange(len(resets)) * resets)
    return (
        (np.append(inside, from_outside) ^ toggle_parity)[last_reset] ^ toggle_parity
    )[1:]


def _split_to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_line_transitions(data: bytes, ends: np.ndarray) -> list[np.ndarray]:
    """Compute each line's final quote state for both start states.

    Lines without quotes cannot change the state, so they skip the regex match.
    """
    offsets = np.append(0, ends)
    has_quote = np.logical_or.reduceat(
        np.frombuffer(data, np.uint8) == ord('"'), offsets[:-1]
    )
    lines_with_quotes = _split_to_binary_array(data, offsets).filter(has_quote)
    end_states = [np.full(len(ends), inside) for inside in (False, True)]
    for ends_inside, pattern in zip(end_states, _ENDS_IN_QUOTES_PATTERNS, strict=True):
        matches = pc.match_substring_regex(lines_with_quotes, pattern)
        ends_inside[has_quote] = matches.to_numpy(zero_copy_only=False)
    return end_states


def _iter_chunks(
    file: BinaryIO, end: int
) -> Iterator[tuple[bytes, np.ndarray, list[np.ndarray]]]:
    """Yield chunks of lines that start before ``end`` as (bytes, line end offsets, transitions)."""
    while data := file.read(max(min(end - file.tell(), CHUNK_BYTES), 0)):
        if not data.endswith(b"\n"):
            data += file.readline().removesuffix(b"\n") + b"\n"
        ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n")) + 1
        yield data, ends, _compute_line_transitions(data, ends)


def _seek_line(file: BinaryIO, start: int) -> None:
    """Seek to the first line that starts at or after ``start``, skipping any byte order mark."""
    file.seek(max(start - 1, 0))
    if start:
        file.readline()
    elif file.read(len(BOM_UTF8)) != BOM_UTF8:
        file.seek(0)


def compute_quote_transition(file: BinaryIO, start: int, end: int) -> list[bool]:
    """Return whether a split ends inside quotes for each start state: outside, then inside."""
    _seek_line(file, start)
    states = [False, True]
    for *_, transitions in _iter_chunks(file, end):
        states = [bool(_apply_transitions(*transitions, state)[-1]) for state in states]
    return states


def records(file: BinaryIO, start: int, end: int, inside: bool) -> Iterator[pa.Array]:
    """Yield a split's records in blocks, with line endings. The last may extend past ``end``."""
    _seek_line(file, start)
    partial_record, starts_in_split = b"", not inside
    for data, ends, transitions in _iter_chunks(file, end):
        states = _apply_transitions(*transitions, inside)
        inside = states[-1]
        offsets = np.append(0, ends[~states] + len(partial_record))
        if starts_in_split or len(offsets) > 1:
            data = partial_record + data
            yield _split_to_binary_array(
                data, offsets if starts_in_split else offsets[1:]
            )
            partial_record = data[offsets[-1] :]
            starts_in_split = True
    if not partial_record:
        return
    for data, ends, transitions in _iter_chunks(file, sys.maxsize):
        record_ends = ends[~_apply_transitions(*transitions, True)]
        if len(record_ends):
            yield pa.array([partial_record + data[: record_ends[0]]])
            return
        partial_record += data
    raise ValueError("a CSV file ends inside a quoted cell")


class _CrToLfReader(io.RawIOBase):
    """A file wrapper that converts CR line endings to LF, preserving byte offsets."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        content = self._file.read(len(buffer)).replace(b"\r", b"\n")
        buffer[: len(content)] = content
        return len(content)


def _detect_line_ending(file: BinaryIO) -> bytes:
    """Return the line ending of the file's first line."""
    file.seek(0)
    return re.search(rb"\r\n?|\n|\Z", file.readline(CHUNK_BYTES))[0]


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[BinaryIO, dict]]:
    filesystems = FileSystemCache()
    for batch in batches:
        for split in batch.to_pylist():
            with io.BufferedReader(
                filesystems.open(split["uri"]), CHUNK_BYTES
            ) as raw_file:
                decompressor = DECOMPRESSORS.get(split["uri"].rpartition(".")[2])
                file = decompressor(raw_file) if decompressor else raw_file
                if _detect_line_ending(file) == b"\r":
                    file = io.BufferedReader(_CrToLfReader(file), CHUNK_BYTES)
                yield file, split


def add_transitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``from_outside`` and ``from_inside`` to each split, defined by ``start`` and ``end``."""
    for file, split in _open_splits(batches):
        end_states = compute_quote_transition(file, split["start"], split["end"])
        split.update(zip(_END_STATE_FIELDS, end_states, strict=True))
        yield pa.RecordBatch.from_pylist([split], TRANSITION_SCHEMA)


def _validate_header(header: bytes, names: list[str], uri: str) -> None:
    (actual_names,) = csv.reader([header.decode(errors="replace")])
    if [name.lower() for name in actual_names] != [name.lower() for name in names]:
        raise ValueError(
            f"the header does not conform to the columns {', '.join(names)}: {uri}"
        )


def read_records(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read records from splits with a known ``inside`` state, skipping headers and blank lines.

    As in Spark's native reader, CRLF within a field becomes LF if the file uses CRLF line endings.
    """
    for file, split in _open_splits(batches):
        has_crlf = _detect_line_ending(file) == b"\r\n"
        expect_header = split["start"] == 0
        blocks = records(file, split["start"], split["end"], split["inside"])
        for block_no, block in enumerate(blocks):
            trimmed = pc.ascii_rtrim(block.view(pa.string()), "\r\n").view(pa.binary())
            non_empty = trimmed.filter(pc.greater(pc.binary_length(trimmed), 0))
            if expect_header and len(non_empty):
                _validate_header(non_empty[0].as_py(), names, split["uri"])
                non_empty, expect_header = non_empty[1:], False
            if has_crlf:
                non_empty = pc.replace_substring(non_empty, "\r\n", "\n")
            records_array = pa.ListArray.from_arrays([0, len(non_empty)], non_empty)
            yield pa.record_batch(
                [*([split[name]] for name in _FILE_FIELDS), [block_no], records_array],
                BLOCK_SCHEMA,
            )
