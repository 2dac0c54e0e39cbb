"""Pack tokenized documents into training sequences using bounded-space online best fit.

See Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).
Each task packs its own partition in a streaming pass, so there is no shuffle and memory is bounded.
The trade-off is about one partially filled sequence per task.
"""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardbook.llm import jobs, ragged
from wardbook.llm.jobs import CHUNK_BYTES, Batches
from wardbook.llm.tokenizer import ID_TYPE, read_definition, worker_encoder
from wardbook.workspace import estimate_size_bytes

# Coalesce partitions to this input size so their partially filled final sequences are negligible.
MIN_TASK_BYTES = 4 << 20

_PLACEMENT_TYPE = pa.struct(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "offset": pa.int64(),
    }
)
_SEQUENCE_SCHEMA = """
    sequence_id long, ids binary,
    pieces array<struct<doc_id: long, piece: int, start: long, length: long, offset: long>>
"""


class Piece(NamedTuple):
    doc_id: int | None
    number: int
    start: int
    length: int
    ids: bytes


class _OpenBins:
    """Open bins indexed by free space. Bit ``n`` of ``_spaces`` is set if a bin has ``n`` free."""

    def __init__(self) -> None:
        self._spaces = 0
        self._bins: dict[int, list[list[Piece]]] = defaultdict(list)
        self.count = 0

    def put(self, pieces: list[Piece], free_space: int) -> None:
        self._bins[free_space].append(pieces)
        self._spaces |= 1 << free_space
        self.count += 1

    def has_room(self, length: int) -> bool:
        return self._spaces.bit_length() > length

    def take_fullest(self, min_space: int = 0) -> tuple[list[Piece], int]:
        """Pop the fullest bin with at least ``min_space`` free; return it and its free space."""
        eligible_mask = self._spaces >> min_space
        free_space = min_space + (eligible_mask & -eligible_mask).bit_length() - 1
        pieces = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._spaces ^= 1 << free_space
        self.count -= 1
        return pieces, free_space


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Place each piece in the fullest open bin it fits in, and yield bins as they close.

    A bin closes when it is full. If a new bin is needed and the ``open_bins`` limit has been
    reached, the fullest open bin is closed first.
    """
    bins = _OpenBins()
    for piece in pieces:
        if bins.has_room(piece.length):
            bin_pieces, free_space = bins.take_fullest(piece.length)
        else:
            if bins.count == open_bins:
                yield bins.take_fullest()[0]
            bin_pieces, free_space = [], capacity
        bin_pieces.append(piece)
        if piece.length == free_space:
            yield bin_pieces
        else:
            bins.put(bin_pieces, free_space - piece.length)
    while bins.count:
        yield bins.take_fullest()[0]


def _tokenize_into_pieces(
    batches: Batches, definition: str, end_id: int, capacity: int
) -> Iterator[Piece]:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Each batch's pieces are yielded longest first, so that short pieces fill the remaining gaps.
    """
    for batch in ragged.split_batches_by_size(batches, "text", 2 * CHUNK_BYTES):
        token_ids, offsets = worker_encoder(definition).encode(batch["text"], end_id)
        pieces = []
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for piece_index, start in enumerate(
                range(0, doc_end - doc_start, capacity)
            ):
                piece_tokens = token_ids[doc_start:doc_end][start : start + capacity]
                pieces.append(
                    Piece(
                        doc_id,
                        piece_index,
                        start,
                        len(piece_tokens),
                        piece_tokens.tobytes(),
                    )
                )
        yield from sorted(pieces, key=lambda piece: -piece.length)


def _sequences_to_batch(sequences: list[list[Piece]], first_id: int) -> pa.RecordBatch:
    placements = []
    for pieces in sequences:
        offsets = itertools.accumulate((piece.length for piece in pieces), initial=0)
        placements.append(
            [(*piece[:4], offset) for piece, offset in zip(pieces, offsets)]
        )
    return pa.record_batch(
        {
            "sequence_id": pa.array(
                range(first_id, first_id + len(sequences)), pa.int64()
            ),
            "ids": [b"".join(piece.ids for piece in pieces) for pieces in sequences],
            "pieces": pa.array(placements, pa.list_(_PLACEMENT_TYPE)),
        }
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Return one row per sequence, with the columns ``sequence_id``, ``ids`` and ``pieces``.

    ``end_id`` is appended to each document's tokens. A document is split only if it exceeds
    ``capacity``, into full-length pieces and a remainder. ``ids`` holds little-endian unsigned
    32-bit integers, without padding. Each entry in ``pieces`` has its ``doc_id``, its index
    ``piece``, its ``start`` in the document, its ``length`` and its ``offset`` in the sequence.
    Sequence ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Every row is packed, including duplicates
    and rows with a null id. Pieces of equal length are packed in input order. Empty input returns
    no sequences. Other columns are ignored.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    definition = read_definition(tokenizer_file)
    rows_per_batch = max(1, CHUNK_BYTES // (capacity * ID_TYPE.itemsize))

    def pack_partition(batches: Batches) -> Batches:
        closed_bins = pack_best_fit(
            _tokenize_into_pieces(batches, definition, end_id, capacity),
            capacity,
            open_bins,
        )
        next_id = TaskContext.get().partitionId() << 33
        while sequences := list(itertools.islice(closed_bins, rows_per_batch)):
            yield _sequences_to_batch(sequences, next_id)
            next_id += len(sequences)

    texts = jobs.select_id_and_text(docs)
    max_partitions = min(max(1, estimate_size_bytes(texts) // MIN_TASK_BYTES), 1 << 30)
    return jobs.map_batches(
        texts.coalesce(max_partitions), pack_partition, _SEQUENCE_SCHEMA
    )
