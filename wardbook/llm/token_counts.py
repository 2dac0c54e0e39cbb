"""Compute exact token counts without materializing the tokens.

Texts are split into short chunks that a counting transducer processes in parallel. Each chunk
defines a map from its entry state to its exit state and token count. These maps compose
associatively, so a prefix scan gives the actual state and cumulative count at every chunk
(Ladner and Fischer, "Parallel prefix computation", 1980).
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardbook.llm import jobs, ragged
from wardbook.llm.tokenizer import read_definition
from wardbook.llm.transducers import END_OF_TEXT, CountingTransducer, check_compilable

CHUNK_BYTES = 64
CHUNKS_PER_SCAN = 4096

# Number of trailing bytes of the previous chunk used to predict a chunk's entry state.
LOOKBACK_BYTES = 16

# Reset the transducer above this many states (about 600 bytes each). Counts are not affected.
MAX_STATES = 200_000


class StateMaps(NamedTuple):
    """State maps of consecutive chunks, one row per (chunk, entry state). Scans start at row 0."""

    exits: np.ndarray
    counts: np.ndarray
    next_rows: np.ndarray


def build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray, state: int
) -> StateMaps:
    """Build each chunk's state map, covering every possible exit state of the previous chunk.

    The state depends mostly on recent bytes, so one predicted state per chunk is nearly always
    enough. Otherwise, as in a long run of one letter, the missing states are evaluated
    speculatively over a growing lookahead window.
    """
    start_states = np.full(len(chunks) - 1, transducer.START)
    predicted_states, _ = transducer.run(start_states, chunks[:-1, -LOOKBACK_BYTES:])

    # Each key packs the chunk index into the high 32 bits and a state into the low 32 bits.
    pending = np.arange(len(chunks)) << 32 | np.append(state, predicted_states)
    keys = exits = counts = np.empty(0, np.int64)
    lookahead, key_limit = 1, len(chunks) << 32
    while len(pending):
        new_exits, new_counts = transducer.run(
            pending & 0xFFFFFFFF, chunks[pending >> 32]
        )
        keys = np.append(keys, pending)
        exits = np.append(exits, new_exits)
        counts = np.append(counts, new_counts)
        next_keys = (pending >> 32) + 1 << 32 | new_exits
        missing = next_keys[(next_keys < key_limit) & ~ragged.is_in(next_keys, keys)]
        chunk_deltas = np.arange(min(lookahead, len(chunks) // (len(missing) + 1) + 1))
        candidates = np.unique(missing[:, None] + (chunk_deltas << 32))
        pending = candidates[(candidates < key_limit) & ~ragged.is_in(candidates, keys)]
        lookahead *= 2

    order = np.argsort(keys)
    keys, exits = keys[order], exits[order]
    return StateMaps(
        exits, counts[order], np.searchsorted(keys, (keys >> 32) + 1 << 32 | exits)
    )


def prefix_scan(maps: StateMaps, n_chunks: int) -> tuple[np.ndarray, int]:
    """Return the cumulative token count after each chunk, and the final state.

    Each iteration composes every map with its successor. This doubles both the number of chunks
    a map spans and the number of chunks whose actual entry state is known.
    """
    counts = np.append(maps.counts, 0)
    next_rows = np.append(maps.next_rows, len(maps.counts))
    entry_rows = np.zeros(1, np.int64)
    prefix_counts = np.zeros(1, np.int64)
    while len(entry_rows) <= n_chunks:
        prefix_counts = np.append(prefix_counts, prefix_counts + counts[entry_rows])
        entry_rows = np.append(entry_rows, next_rows[entry_rows])
        counts = counts + counts[next_rows]
        next_rows = next_rows[next_rows]
    return prefix_counts[1 : n_chunks + 1], int(maps.exits[entry_rows[n_chunks - 1]])


def _iter_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
    """Yield each scan's chunks, the slice of texts they cover, and those texts' chunk offsets.

    Every text is padded with at least one ``END_OF_TEXT``. A long text spans multiple scans.
    """
    data, offsets = ragged.unpack(texts)
    chunk_offsets = ragged.lengths_to_offsets(np.diff(offsets) // CHUNK_BYTES + 1)
    for rows, bounds in ragged.windows(chunk_offsets, CHUNKS_PER_SCAN):
        starts = offsets[rows] + (bounds[:-1] - chunk_offsets[rows]) * CHUNK_BYTES
        ends = np.minimum(starts + np.diff(bounds) * CHUNK_BYTES, offsets[1:][rows])
        local_offsets = bounds - bounds[0]
        chunks = np.full((local_offsets[-1], CHUNK_BYTES), END_OF_TEXT, np.uint8)
        positions = ragged.concat_ranges(
            local_offsets[:-1] * CHUNK_BYTES, ends - starts
        )
        chunks.ravel()[positions] = np.minimum(
            data[starts[0] : ends[-1]], END_OF_TEXT - 1
        )
        yield chunks, rows, local_offsets


def count_tokens_per_text(
    transducer: CountingTransducer, texts: pa.Array
) -> np.ndarray:
    """Return the token count of each UTF-8 text in a column."""
    totals = np.zeros(len(texts), np.int64)
    state = transducer.START
    for chunks, rows, offsets in _iter_chunks(texts):
        if len(transducer) > MAX_STATES:
            state = transducer.forget_all_but(state)
        cumulative, state = prefix_scan(
            build_state_maps(transducer, chunks, state), len(chunks)
        )
        totals[rows] += np.diff(np.append(0, cumulative)[offsets])
    return totals


@functools.lru_cache(maxsize=1)
def _get_worker_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, matching a byte-level BPE tokenizer on each full text.

    No BOS or EOS token is added, and a special token within a text counts as one. Both counts are 0
    for null and empty texts. Long texts are processed one scan at a time in fixed working memory.
    Duplicate rows get the same counts, and an empty input returns no rows. No shuffle is needed.
    Existing columns with these two names are replaced; all others are preserved.
    """
    definition = read_definition(tokenizer_file)
    check_compilable(json.loads(definition))

    def compute_metrics(texts: pa.Array) -> pa.RecordBatch:
        n_tokens = count_tokens_per_text(_get_worker_transducer(definition), texts)
        return pa.record_batch(
            {"n_bytes": np.diff(ragged.unpack(texts)[1]), "n_tokens": n_tokens}
        )

    return jobs.with_text_metrics(docs, compute_metrics, "n_bytes long, n_tokens long")
