"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Based on Lee et al., "Deduplicating training data makes language models better" (2022). A *window*
is a substring of ``length`` bytes within a document. The corpus is partitioned into shards of about
one megabyte, and a suffix array finds the repeated windows within each shard.

Merging every pair of suffix arrays would be quadratic. Instead, each window has an *anchor*, a
content-defined substring, so equal windows have equal anchors. For each anchor that also occurs in
another shard, a shard emits its *runs*: adjacent windows sorted in suffix order, with the excerpt
that contains them. Runs with the same anchor are merged by binary search. Hashes are used only for
partitioning; window equality is always checked on the bytes.

Results are represented as *marks*, weighted ranges of window start positions: +1 if repeated within
the shard, +1 if the anchor is shared, and -1 if the merge finds no cross-shard match. A window is
repeated if its total weight is positive. An unmatched window has exactly one source location, so
identical runs can be aggregated to a count before the shuffle, and no result has to be joined back
to them, regardless of how many there are.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged, suffix_arrays
from wardbook.llm.jobs import CHUNK_BYTES, Batches
from wardbook.workspace import scratch_folder

# Odd multiplier for Fibonacci hashing: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_MARKS_SCHEMA = "row long, start long, end long, weight long"
_SHARD_RESULT_SCHEMA = f"{_MARKS_SCHEMA}, anchor long, excerpt binary, windows binary"
_RUNS_SCHEMA = (
    "anchor long, row long, start long, excerpt binary, windows binary, part long"
)
_REMOVAL_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, text string"


class _DocumentSlices:
    """Concatenated document slices. Consecutive slices of a long document overlap by
    ``length - 1`` bytes, so each window is contained in exactly one slice."""

    def __init__(self, slices: pa.Table | pa.RecordBatch, length: int) -> None:
        self._slices, self._length = slices, length
        self.text, self._offsets = ragged.unpack(slices["text"])
        self.is_window = np.ones(len(self.text), bool)
        self.is_window[self._offsets[1:, None] - np.arange(1, length)] = False

    def slice_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map each position to its document ``row`` and its ``start`` offset in that document."""
        slice_ids = self.slice_of(positions)
        starts = (
            self._slices["start"].to_numpy()[slice_ids]
            + positions
            - self._offsets[slice_ids]
        )
        return {"row": self._slices["row"].to_numpy()[slice_ids], "start": starts}

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each anchor's hash, first window position and window count.

        An anchor spans about a third of its window and starts at the minimizer, the candidate
        eight-byte substring with the lowest hash.
        """
        words = suffix_arrays.uint64_windows(self.text)
        anchor_bytes = 8 * max(1, self._length // 24)
        minimizers = words * _HASH_MULTIPLIER >> 32 << 32 | np.arange(
            len(words), dtype=np.uint64
        )
        width = 1
        n_candidates = self._length - anchor_bytes + 1
        while width < n_candidates:
            step = min(width, n_candidates - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step

        windows = np.flatnonzero(self.is_window)
        run_offsets = ragged.run_offsets(minimizers.take(windows))
        run_starts = windows[run_offsets[:-1]]
        positions = minimizers[run_starts] & 0xFFFFFFFF
        hashes = np.zeros(len(run_starts), np.uint64)
        for offset in range(0, anchor_bytes, 8):
            hashes = (
                hashes ^ hashes >> 29 ^ words[positions + offset]
            ) * _HASH_MULTIPLIER
        return hashes.view(np.int64), run_starts, np.diff(run_offsets)


def _shard_documents(
    indexed_docs: DataFrame, n_shards: int, slice_bytes: int, length: int
) -> DataFrame:
    """Slice documents of at least ``length`` bytes and assign each slice to a shard by hash."""
    eligible_docs = indexed_docs.filter(F.col("n_bytes") >= length)
    starts = F.sequence(
        F.lit(0).cast("long"), F.col("n_bytes") - length, F.lit(slice_bytes)
    )
    return eligible_docs.select("row", "text", F.explode(starts).alias("start")).select(
        "row",
        "start",
        F.substring("text", F.col("start") + 1, slice_bytes + length - 1).alias("text"),
        F.pmod(F.xxhash64("row", "start"), n_shards).alias("shard"),
    )


def _find_shared_anchors(slices: DataFrame, length: int, scratch_dir: str) -> DataFrame:
    """Return ``(anchor, shard)`` rows for anchors that occur in more than one shard."""

    def extract_anchors(batches: Batches) -> Batches:
        for batch in ragged.split_batches_by_size(batches, "text", CHUNK_BYTES // 16):
            doc_slices = _DocumentSlices(batch, length)
            anchors, starts, _ = doc_slices.anchors()
            shards = batch["shard"].to_numpy()[doc_slices.slice_of(starts)]
            is_run_start = ragged.run_start_mask(anchors, shards)
            yield pa.record_batch(
                {"anchor": anchors[is_run_start], "shard": shards[is_run_start]}
            )

    with scratch_folder(slices.sparkSession, "anchors") as temp_dir:
        shard_anchors = jobs.map_batches(
            slices, extract_anchors, "anchor long, shard long"
        )
        shard_anchors = jobs.materialize(shard_anchors, temp_dir)
        anchor_flags = shard_anchors.groupBy("anchor").agg(
            (F.min("shard") < F.max("shard")).alias("shared")
        )
        shared = jobs.materialize(
            anchor_flags.filter("shared").select("anchor"), temp_dir
        )
        return jobs.materialize(
            shard_anchors.join(shared, "anchor", "left_semi"), scratch_dir
        )


def _search_shard(slices: pa.Table, shared: pa.Table, length: int) -> pa.Table:
    """Return a shard's marks (non-null ``weight``) and its runs to merge (non-null ``anchor``)."""
    shard = _DocumentSlices(slices, length)
    order = suffix_arrays.build_suffix_array(shard.text)
    is_repeated, is_first = suffix_arrays.find_repeated_windows(
        shard.text, order, shard.is_window, length
    )
    anchors, starts, sizes = shard.anchors()
    is_shared = ragged.is_in(anchors, shared["anchor"].to_numpy())
    anchors = anchors[is_shared]
    starts = starts[is_shared]
    sizes = sizes[is_shared]
    run_ids = np.full(len(order), -1, np.int32)
    run_ids[ragged.concat_ranges(starts, sizes)] = np.repeat(
        np.arange(len(starts)), sizes
    )

    mark_starts, mark_ends = np.hstack(
        [ragged.find_true_runs(is_repeated), ragged.find_true_runs(run_ids >= 0)]
    )
    marks = shard.locate(mark_starts)
    marks |= {
        "end": marks["start"] + mark_ends - mark_starts,
        "weight": np.ones_like(mark_ends),
    }

    windows = order[np.flatnonzero(((run_ids >= 0) & is_first).take(order))]
    windows = windows[np.argsort(run_ids[windows], kind="stable")]
    offsets = ragged.run_offsets(run_ids[windows])
    min_pos, max_pos = (
        ufunc.reduceat(windows, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
    )
    relative_pos = (windows - np.repeat(min_pos, np.diff(offsets))).astype(
        np.min_scalar_type(length)
    )
    excerpts = [
        shard.text[first : last + length].tobytes()
        for first, last in zip(min_pos, max_pos)
    ]
    runs = shard.locate(min_pos) | {
        "anchor": anchors[run_ids[min_pos]],
        "excerpt": pa.array(excerpts, pa.binary()),
        "windows": ragged.pack(relative_pos, offsets),
    }
    return pa.concat_tables(
        [pa.table(marks), pa.table(runs)], promote_options="default"
    )


def _split_runs(batches: Batches, length: int) -> Batches:
    """Partition each run's windows into ``parts`` by content hash, preserving suffix order."""
    offset_type = np.min_scalar_type(length)
    for batch in ragged.split_batches_by_size(batches, "windows", 1 << 15):
        sub_runs = []
        for run in batch.to_pylist():
            excerpt = run["excerpt"]
            n_parts = run.pop("parts")
            part_windows = defaultdict(list)
            for window in np.frombuffer(run["windows"], offset_type).tolist():
                part_windows[
                    zlib.crc32(excerpt[window : window + length]) % n_parts
                ].append(window)
            for part, windows in part_windows.items():
                min_pos = min(windows)
                sub_run = {
                    "start": run["start"] + min_pos,
                    "excerpt": excerpt[min_pos : max(windows) + length],
                    "windows": (np.array(windows, offset_type) - min_pos).tobytes(),
                    "part": part,
                }
                sub_runs.append(run | sub_run)
        yield pa.RecordBatch.from_pylist(sub_runs)


def _split_skewed_groups(
    runs: DataFrame, max_windows: int, length: int, scratch_dir: str
) -> DataFrame:
    """Add a ``part`` column that splits skewed anchors to limit the distinct windows per group."""
    n_windows = F.octet_length("windows") / np.min_scalar_type(length).itemsize
    run_sizes = runs.select(
        "anchor", F.xxhash64("excerpt", "windows"), n_windows.alias("n")
    )
    n_parts = F.ceil(F.sum("n") / max_windows).alias("parts")
    skewed_anchors = (
        run_sizes.distinct().groupBy("anchor").agg(n_parts).filter("parts > 1")
    )
    skewed_anchors = jobs.materialize(skewed_anchors, scratch_dir)
    split = partial(_split_runs, length=length)
    unsplit_runs = runs.join(skewed_anchors, "anchor", "left_anti").withColumn(
        "part", F.lit(0)
    )
    return jobs.map_batches(
        runs.join(skewed_anchors, "anchor"), split, _RUNS_SCHEMA
    ).unionByName(unsplit_runs)


def _merge_runs(runs: pa.Table, length: int) -> pa.Table:
    """Merge runs and return marks of weight -1 for windows that occur in no other run."""
    runs = runs.sort_by([("anchor", "ascending"), ("part", "ascending")])
    group_offsets = ragged.run_offsets(
        runs["anchor"].to_numpy(), runs["part"].to_numpy()
    )
    text, excerpt_offsets = ragged.unpack(runs["excerpt"])
    relative_pos, offsets = ragged.unpack(runs["windows"], np.min_scalar_type(length))
    run_ids = ragged.owners(offsets)
    windows = excerpt_offsets[run_ids] + relative_pos
    matched = suffix_arrays.find_cross_run_matches(
        text, windows, offsets, group_offsets, length
    )

    unmatched = np.zeros(len(text), bool)
    unmatched[windows] = ~matched & (runs["copies"].to_numpy() == 1)[run_ids]
    starts, ends = ragged.find_true_runs(unmatched)
    source_runs = np.searchsorted(excerpt_offsets, starts, "right") - 1
    shift = runs["start"].to_numpy()[source_runs] - excerpt_offsets[source_runs]
    return pa.table(
        {
            "row": runs["row"].to_numpy()[source_runs],
            "start": starts + shift,
            "end": ends + shift,
            "weight": np.full(len(source_runs), -1),
        }
    )


def _mark_repeated_windows(
    indexed_docs: DataFrame, length: int, shard_bytes: int, scratch_dir: str
) -> DataFrame:
    n_bytes = indexed_docs.agg(F.sum("n_bytes")).first()[0] or 1
    slices = _shard_documents(
        indexed_docs, math.ceil(n_bytes / shard_bytes), shard_bytes // 16 + 1, length
    )
    shared = _find_shared_anchors(slices, length, scratch_dir)
    search = partial(_search_shard, length=length)
    shard_results = jobs.materialize(
        jobs.map_cogroups(slices, shared, "shard", search, _SHARD_RESULT_SCHEMA),
        scratch_dir,
    )
    marks = shard_results.filter(F.isnotnull("weight")).select(
        "row", "start", "end", "weight"
    )
    runs = shard_results.filter(F.isnotnull("anchor")).drop("end", "weight")

    # Merging materializes each window's bytes, so a merge task handles fewer windows than a shard.
    runs = _split_skewed_groups(runs, shard_bytes // 4, length, scratch_dir)
    n_marked = marks.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 1
    bucket = F.pmod(F.xxhash64("anchor", "part"), math.ceil(8 * n_marked / shard_bytes))
    # The source location is only used for single-copy runs, where min() returns that copy's values.
    deduped_runs = runs.groupBy("anchor", "part", "excerpt", "windows").agg(
        F.count("*").alias("copies"),
        F.min("row").alias("row"),
        F.min("start").alias("start"),
    )
    merge = partial(_merge_runs, length=length)
    unmatched_marks = jobs.map_groups(
        deduped_runs.withColumn("bucket", bucket), ["bucket"], merge, _MARKS_SCHEMA
    )
    return marks.unionByName(unmatched_marks)


def _compute_removed_spans(marks: list[dict], length: int) -> list[list[int]]:
    """Return the merged byte ranges covered by windows with a positive total mark weight."""
    deltas: dict[int, int] = defaultdict(int)
    for mark in marks:
        deltas[mark["start"]] += mark["weight"]
        deltas[mark["end"]] -= mark["weight"]
    spans: list[list[int]] = []
    positions, total_weight = sorted(deltas), 0
    for start, end in zip(positions, positions[1:]):
        total_weight += deltas[start]
        if total_weight > 0 and spans and start <= spans[-1][1]:
            spans[-1][1] = end + length - 1
        elif total_weight > 0:
            spans.append([start, end + length - 1])
    return spans


def _remove_marked_spans(
    texts: pa.Array, marks: pa.Array, length: int
) -> pa.RecordBatch:
    all_spans = []
    retained_bytes = []
    decoded_texts = []
    for text, doc_marks in zip(texts, marks.to_pylist()):
        text, spans = text.as_py(), _compute_removed_spans(doc_marks or [], length)
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        all_spans.append([tuple(span) for span in spans])
        retained_bytes.append(b"".join(segments))
        decoded_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    span_type = pa.struct({"start": pa.int64(), "end": pa.int64()})
    return pa.record_batch(
        {
            "n_bytes": np.diff(ragged.unpack(texts)[1]),
            "spans": pa.array(all_spans, pa.list_(span_type)),
            "kept": retained_bytes,
            "text": decoded_texts,
        }
    )


def remove_repeated_passages(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones, and duplicates are detected on the
    original input. Returns the input with ``n_bytes`` (the original size), ``spans`` (the removed
    byte ranges), ``kept`` (the remaining bytes) and ``text`` (those bytes decoded, dropping any
    character split by a span boundary).

    Null texts become empty strings, and texts shorter than a window are unchanged. Very long texts
    are split across shards. Rows are identified by position rather than id, so duplicate rows count
    as repeated content and null ids are safe. Empty input produces empty output. Other columns are
    preserved unless their names collide with those above. ``shard_bytes`` controls task memory
    (about 100 bytes per shard byte) and does not affect the result.
    """
    if length < 8 or shard_bytes < length:
        raise ValueError("a window must have at least 8 bytes, and fit in a shard")
    indexed_docs = jobs.nest_document(docs).select(
        F.monotonically_increasing_id().alias("row"),
        "document",
        jobs.text_bytes().alias("text"),
        F.octet_length(jobs.text_bytes()).cast("long").alias("n_bytes"),
    )
    indexed_docs = jobs.materialize(indexed_docs)
    with scratch_folder(docs.sparkSession, "suffixes") as scratch_dir:
        by_row = _mark_repeated_windows(
            indexed_docs, length, shard_bytes, scratch_dir
        ).groupBy("row")
        marks = by_row.agg(
            F.collect_list(F.struct("start", "end", "weight")).alias("marks")
        )
        marked_docs = indexed_docs.join(jobs.materialize(marks), "row", "left")

    deduped_docs = jobs.with_computed_columns(
        marked_docs,
        partial(_remove_marked_spans, length=length),
        _REMOVAL_SCHEMA,
        "text",
        "marks",
    )
    return jobs.unnest_document(deduped_docs, "n_bytes", "spans", "kept")
