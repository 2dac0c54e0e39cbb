"""Executor tasks for listing, unzipping and writing files.

Spark has no reader for zip archives, and its text reader does not provide line numbers. These tasks
cover only those gaps and return blocks of lines to Spark, which does all the parsing.
"""

from __future__ import annotations

import io
import itertools
import lzma
import os
import re
import string
import struct
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("uri", pa.string()), ("is_folder", pa.bool_())]
)
BLOCK_SCHEMA = pa.schema(
    [
        ("readable", pa.bool_()),
        ("header", pa.string()),
        ("header_no", pa.int32()),
        ("first_line_no", pa.int32()),
        ("last_line_no", pa.int32()),
        ("lines", pa.list_(pa.string())),
    ]
)
BLOCKS_PER_BATCH = 64
FILES_PER_PAGE = 10_000

# Exceptions that the decoders raise on corrupt content. Storage failures raise StorageError instead.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class TextFormat:
    """Encoding, compression and header detection options for a text file."""

    encoding: str
    errors: str = "strict"
    zipped: bool = False
    header_marker: str = ""
    header_within: int = 0
    block_size: int = 1 << 18


class StorageError(Exception):
    """A file could not be read from storage. Fails the task so that Spark retries it."""


class _StorageReader(io.RawIOBase):
    """Wraps read failures in ``StorageError`` to distinguish them from corrupt content.

    A corrupt archive can seek to any position, so only in-bounds reads are passed to storage.
    """

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._position = file, 0
        self._size = file.seek(0, io.SEEK_END)

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        if bytes_to_read <= 0:
            return 0
        try:
            self._file.seek(self._position)
            content = self._file.read(bytes_to_read)
        except Exception as error:
            raise StorageError(str(error)) from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        re.sub("^s3a:", "s3:", quote(uri, safe=string.punctuation))
    )


class FileSystemCache:
    """Resolves URIs, caching one filesystem connection per folder."""

    def __init__(self) -> None:
        self._folders: dict[str, tuple[FileSystem, str]] = {}

    def resolve(self, uri: str) -> tuple[FileSystem, str]:
        folder, _, name = uri.rpartition("/")
        if folder not in self._folders:
            self._folders[folder] = _resolve_filesystem(folder)
        filesystem, path = self._folders[folder]
        return filesystem, f"{path}/{unquote(name)}"

    def open(self, source: bytes | str) -> BinaryIO:
        if isinstance(source, str):
            filesystem, path = self.resolve(source)
            return filesystem.open_input_file(path)
        return io.BytesIO(source)


def _open_text_stream(file: BinaryIO, text_format: TextFormat) -> io.TextIOWrapper:
    if text_format.zipped:
        archive = zipfile.ZipFile(file)
        (member,) = (entry for entry in archive.infolist() if not entry.is_dir())
        file = archive.open(member)
    return io.TextIOWrapper(
        file, text_format.encoding, text_format.errors, newline="\n"
    )


def iter_file_blocks(file: BinaryIO, text_format: TextFormat) -> Iterator[dict]:
    """Yield one or more blocks of lines. A corrupt file ends with a ``readable=False`` block."""
    reader = io.BufferedReader(_StorageReader(file), 1 << 20)
    try:
        stream = _open_text_stream(reader, text_format)
        lines = list(itertools.islice(stream, text_format.header_within))
        leading_lines = enumerate(_strip_line_endings(lines), 1)
        matches = (
            (line_no, line)
            for line_no, line in leading_lines
            if text_format.header_marker in line
        )
        header_no, header = next(matches, (None, None))
        file_fields = {"readable": True, "header": header, "header_no": header_no}

        first_line_no = 1
        lines += stream.readlines(text_format.block_size)
        while next_lines := stream.readlines(text_format.block_size):
            yield {
                **file_fields,
                "first_line_no": first_line_no,
                "lines": _strip_line_endings(lines),
            }
            first_line_no, lines = first_line_no + len(lines), next_lines
        final_range = {
            "first_line_no": first_line_no,
            "last_line_no": first_line_no + len(lines) - 1,
        }
        yield {**file_fields, **final_range, "lines": _strip_line_endings(lines)}
    except _CORRUPT_FILE_ERRORS:
        yield {"readable": False}


def _strip_line_endings(lines: list[str]) -> list[str]:
    return [
        line[:-2] if line.endswith("\r\n") else line.removesuffix("\n")
        for line in lines
    ]


def read_blocks(
    text_format: TextFormat, source: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, replacing ``source`` (file bytes or URI) with the block columns."""
    filesystems = FileSystemCache()

    def iter_batch_blocks(batch: pa.RecordBatch) -> Iterator[tuple[int, dict]]:
        for row_index, value in enumerate(batch[source]):
            with filesystems.open(value.as_py()) as file:
                yield from (
                    (row_index, block) for block in iter_file_blocks(file, text_format)
                )

    for batch in batches:
        passthrough = batch.drop_columns(source)
        blocks = iter_batch_blocks(batch)
        while chunk := list(itertools.islice(blocks, BLOCKS_PER_BATCH)):
            left = passthrough.take([row_index for row_index, _ in chunk])
            right = pa.RecordBatch.from_pylist(
                [block for _, block in chunk], BLOCK_SCHEMA
            )
            yield pa.record_batch(
                left.columns + right.columns, left.schema.names + BLOCK_SCHEMA.names
            )


def iter_listing_pages(
    folder: dict, entries: Iterable[tuple[str, bool]]
) -> Iterator[list[dict]]:
    """Yield pages of ``LISTING_SCHEMA`` rows for the non-hidden ``(name, is_folder)`` entries."""
    prefix = folder["file_name"] and f"{folder['file_name']}/"
    rows = (
        {
            "file_name": prefix + name,
            "uri": f"{folder['uri']}/{quote(name)}",
            "is_folder": is_folder,
        }
        for name, is_folder in entries
        if not name.startswith(".")
    )
    while page := list(itertools.islice(rows, FILES_PER_PAGE)):
        yield page


def open_mounted_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each folder in a listing into its entries, page by page. Files pass through."""
    for batch in batches:
        yield batch.filter(pc.invert(batch["is_folder"])).cast(LISTING_SCHEMA)
        for folder in batch.filter(batch["is_folder"]).to_pylist():
            with os.scandir(_resolve_filesystem(folder["uri"])[1]) as entries:
                usable = (
                    entry for entry in entries if entry.is_file() or entry.is_dir()
                )
                for page in iter_listing_pages(
                    folder, ((entry.name, entry.is_dir()) for entry in usable)
                ):
                    yield pa.RecordBatch.from_pylist(page, LISTING_SCHEMA)


def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each ``content`` to a hidden temporary file, then move it to its ``uri``.

    This prevents a failed or duplicate task attempt from leaving a partial file at the final path.
    """
    filesystems = FileSystemCache()
    for batch in batches:
        for uri, content in zip(batch["uri"], batch["content"], strict=True):
            filesystem, path = filesystems.resolve(uri.as_py())
            if filesystem.get_file_info(path).is_file:
                continue
            folder = path.rpartition("/")[0]
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            filesystem.create_dir(folder)
            with filesystem.open_output_stream(temp_path) as file:
                file.write(content.as_buffer())
            filesystem.move(temp_path, path)
        yield batch.select(["uri"])
