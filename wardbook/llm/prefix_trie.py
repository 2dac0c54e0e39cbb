"""Build a prefix trie over conversations to measure the savings from deduplicating shared prefixes.

The trie is never built as an in-memory tree. Sorting makes conversations with a common prefix
adjacent, so a node is an interval in which the longest common prefix (LCP) of every adjacent pair
is at least the node's depth. Each candidate prefix's interval is found independently, by binary
searching a sparse table of the LCPs in both directions. All node metrics are range sums or range
minima over that interval.

The data held by a single task is bounded:

- Each turn is replaced by a *symbol*, the 128-bit digest of its role and text.
- The sorted rows are split into blocks. A node that touches a block boundary is merged from partial
  nodes afterwards, so any number of conversations can share a prefix.
- A long conversation is split into *segments*, one per *level*. Each starts with a symbol that
  hashes all preceding turns, and ends with a one-turn lookahead.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged
from wardbook.llm.range_minimum import SparseTable
from wardbook.operators.crosstab import union_by_name, sum_by
from wardbook.operators.joins import join_summary
from wardbook.operators.ranking import deduplicate_by_key, add_row_numbers
from wardbook.workspace import scratch_folder

SYMBOL_BYTES = 16
DIGESTS_PER_BATCH = 10_000

# A segment's contribution to its ancestor subtrees, relative to the previous segment in sort order:
# the characters the two share, and one extra leaf if it starts a new branch.
_SAVINGS_COLUMNS = ["saved_chars", "forks"]
_SUM_COLUMNS = ["n_convs", "n_children", *_SAVINGS_COLUMNS]
_PARTIAL_NODES_SCHEMA = """
    block long, conv_id long, depth long, parent_conv_id long, edge binary, parent_edge binary,
    is_node boolean, n_convs long, n_children long, saved_chars long, forks long, ends array<long>
"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the node's minimum conversation id.

    ``nodes`` holds each node's ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    the ``n_leaves`` of its subtree, and ``saved_chars``: the code points saved in its subtree by
    storing each node's last turn once instead of once per conversation. In ``endings``, ``ends``
    lists the conversations that end at a node, in ascending order. Long lists span several rows.
    """

    nodes: DataFrame
    endings: DataFrame


def _hash_symbol(*parts: Column | str) -> Column:
    return F.substring(F.unhex(F.sha2(F.concat_ws(":", *parts), 256)), 1, SYMBOL_BYTES)


def _hash_turn() -> Column:
    return _hash_symbol(F.length("role"), "role", "text").alias("symbol")


def _normalize_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn")
    return (
        turns.filter(F.isnotnull("conv_id"))
        .select(turn_key, role, text)
        .toDF("slot", "role", "text")
    )


def _build_ordered_symbols(turns: DataFrame, scratch_dir: str) -> DataFrame:
    """Return each turn's ``symbol``, ``chars`` and ``position``. Sort by text only to break ties."""
    normalized = _normalize_turns(turns)
    duplicate_keys = jobs.materialize(
        normalized.groupBy("slot").count().filter("count > 1"), scratch_dir
    )
    hashed = normalized.join(duplicate_keys, "slot", "left").select(
        "slot.*",
        F.when(F.isnotnull("count"), F.struct("role", "text")).alias("tie"),
        _hash_turn(),
        F.length("text").alias("chars"),
    )
    sort_cols = ["turn", "tie"]
    numbered = add_row_numbers(
        jobs.materialize(hashed, scratch_dir),
        sort_cols,
        "position",
        ["conv_id"],
        scratch_dir,
    )
    return numbered.drop(*sort_cols)


def _build_segments(symbols: DataFrame, segment_turns: int) -> DataFrame:
    """Return concatenated binary ``symbols`` and their ``chars`` per conversation and ``level``."""
    position = F.col("position")
    level = F.col("level")
    min_level, max_level = (
        F.floor(F.greatest(position - n, F.lit(0)) / segment_turns) for n in (2, 0)
    )
    turn_in_segment = F.when(
        position > level * segment_turns, F.struct(position, "symbol", "chars")
    )
    segments = (
        symbols.withColumn("level", F.explode(F.sequence(min_level, max_level)))
        .groupBy("conv_id", "level")
        .agg(F.sort_array(F.collect_list(turn_in_segment)).alias("turns"))
        .withColumn(
            "symbols", F.unhex(F.array_join(F.transform("turns.symbol", F.hex), ""))
        )
    )
    without_lookahead = F.substring("symbols", 1, segment_turns * SYMBOL_BYTES)
    level_window = Window.partitionBy("conv_id").orderBy(level)
    preceding_window = level_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), level, without_lookahead)).over(
            preceding_window
        )
        for seed in (1, 2)
    )
    return segments.select(
        "conv_id",
        "level",
        F.concat(_hash_symbol(level, *prefix_hashes), "symbols").alias("symbols"),
        F.array_prepend("turns.chars", 0).alias("chars"),
    )


class _SegmentBlock:
    """A block of consecutive sorted segments. Rows before ``first`` belong to the previous block."""

    def __init__(self, rows: pa.Table, segment_turns: int) -> None:
        self.rows = rows = rows.sort_by("rank")
        self.first = int(np.count_nonzero(rows["borrowed"].to_numpy()))
        self.segment_turns = segment_turns
        self.levels = rows["level"].to_numpy()
        self.symbols, self.offsets = ragged.unpack(rows["symbols"], f"V{SYMBOL_BYTES}")
        self.starts, self.lengths = self.offsets[:-1], np.diff(self.offsets)
        self.chars_before = ragged.lengths_to_offsets(
            ragged.whole(rows["chars"]).flatten().to_numpy()
        )
        self.lcps = self._common_prefixes()

    def _common_prefixes(self) -> np.ndarray:
        """Return the length, in symbols, of each row's LCP with the previous row."""
        max_lcps = np.minimum(self.lengths[:-1], self.lengths[1:])
        prev_idx, curr_idx = (
            ragged.concat_ranges(starts, max_lcps)
            for starts in (self.starts[:-1], self.starts[1:])
        )
        mismatches = np.append(
            np.flatnonzero(self.symbols[prev_idx] != self.symbols[curr_idx]),
            len(prev_idx),
        )
        pair_starts = ragged.lengths_to_offsets(max_lcps)[:-1]
        return np.append(
            0,
            np.minimum(
                mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts,
                max_lcps,
            ),
        )

    def _chars(self, rows: np.ndarray | slice, lengths: np.ndarray) -> np.ndarray:
        return (
            self.chars_before[self.starts[rows] + lengths]
            - self.chars_before[self.starts[rows]]
        )

    def _is_node(self, rows: np.ndarray | slice, lengths: np.ndarray) -> np.ndarray:
        """Return a mask of the prefixes emitted at this level. The rest overlap adjacent levels."""
        return (lengths > (self.levels[rows] > 0)) & (lengths <= self.segment_turns + 1)

    def _gains(self) -> dict[str, np.ndarray]:
        all_rows = slice(None)
        forks = self._is_node(all_rows, self.lcps) & (
            self.lcps < np.roll(self.lengths, 1)
        )
        saved_chars = self._chars(
            all_rows, np.minimum(self.lcps, self.segment_turns + 1)
        )
        return {"saved_chars": saved_chars, "forks": forks.astype(np.int64)}

    def gains(self) -> pa.Table:
        key_columns = {"conv_id": self.rows["conv_id"], "level": self.levels}
        return pa.table(key_columns | self._gains())[self.first :]

    def _edge_names(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return a digest for each prefix that may cross a block boundary, and null otherwise."""
        at_boundary = (left < self.first) | (right == len(self.rows) - 1)
        spans = np.stack([self.starts[left], lengths], axis=1)[at_boundary]
        unique_spans, inverse = np.unique(spans, axis=0, return_inverse=True)
        digests = [
            hashlib.sha256(self.symbols[start : start + n].tobytes()).digest()
            for start, n in unique_spans
        ]
        index = np.zeros(len(left), np.int64)
        index[at_boundary] = inverse.ravel()
        return pa.array(digests, pa.binary()).take(pa.array(index, mask=~at_boundary))

    def _ends(self, rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """List the ids of each row and its duplicates if the row has exactly the given length."""
        run_offsets = np.append(
            np.flatnonzero(self.lcps < self.lengths), len(self.rows)
        )
        run_lengths = run_offsets[np.searchsorted(run_offsets, rows, "right")] - rows
        counts = np.where(lengths == self.lengths[rows], run_lengths, 0)
        ids = self.rows["conv_id"].to_numpy()[ragged.concat_ranges(rows, counts)]
        return ragged.lists(ids, ragged.lengths_to_offsets(counts))

    def pieces(self) -> pa.Table:
        """Compute partial aggregates for every node that has a conversation in this block.

        A row's candidate prefixes start at its LCP with the previous row, so each new prefix
        directly follows its parent.
        """
        owned_rows = np.arange(self.first, len(self.rows))
        min_lengths = np.where(
            owned_rows > self.first, np.maximum(self.lcps[owned_rows], 1), 1
        )
        counts = self.lengths[owned_rows] - min_lengths + 1
        rows, lengths = np.repeat(owned_rows, counts), ragged.concat_ranges(
            min_lengths, counts
        )

        lcp_table = SparseTable(self.lcps)
        left, right = rows - lcp_table.run_up_to(
            rows, lengths
        ), rows + lcp_table.run_from(rows + 1, lengths)
        clipped_left = np.maximum(left, self.first)
        min_conv_ids = SparseTable(self.rows["conv_id"].to_numpy()).minimum(
            clipped_left, right
        )
        boundary_digests = self._edge_names(left, right, lengths)
        keys = self.starts[clipped_left] + lengths
        parent_keys = np.sort(keys[np.flatnonzero((left == rows) & (lengths > 1)) - 1])

        node_idx = np.flatnonzero(clipped_left == rows)
        rows, lengths, left, right, keys = (
            array[node_idx] for array in (rows, lengths, left, right, keys)
        )
        n_children = np.searchsorted(parent_keys, keys, "right") - np.searchsorted(
            parent_keys, keys
        )
        sums = {"n_convs": right - rows + 1, "n_children": n_children}
        for name, savings in self._gains().items():
            level_cumsum = ragged.lengths_to_offsets(savings)
            deeper_cumsum = ragged.lengths_to_offsets(self.rows[name].to_numpy())
            sums[name] = (
                level_cumsum[right + 1]
                - level_cumsum[left + 1]
                + deeper_cumsum[right + 1]
                - deeper_cumsum[rows]
            )
        sums["saved_chars"] -= (right - left) * self._chars(rows, lengths - 1)
        return pa.table(
            {
                "block": self.rows["block"].take(rows),
                "conv_id": min_conv_ids[node_idx],
                "depth": self.levels[rows] * self.segment_turns + lengths - 1,
                "parent_conv_id": pa.array(
                    min_conv_ids[node_idx - 1], mask=lengths == 1
                ),
                "edge": boundary_digests.take(node_idx),
                "parent_edge": boundary_digests.take(
                    pa.array(node_idx - 1, mask=lengths == 1)
                ),
                "is_node": self._is_node(rows, lengths),
                **sums,
                "ends": self._ends(rows, lengths),
            }
        )


def _resolve_node_ids(partial_nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Set the id of each partial node and its parent to their minimum ``conv_id`` across blocks.

    The join key includes the block to avoid skew when a node has many children.
    """
    boundary_nodes = partial_nodes.filter(F.isnotnull("edge"))
    min_conv_ids = boundary_nodes.groupBy("edge").agg(F.min("conv_id").alias("lowest"))
    id_lookup = jobs.materialize(
        join_summary(boundary_nodes.select("edge", "block"), min_conv_ids, ["edge"]),
        scratch_dir,
    )
    for digest_col, id_col in (("edge", "conv_id"), ("parent_edge", "parent_conv_id")):
        joined = partial_nodes.join(
            id_lookup.withColumnRenamed("edge", digest_col),
            ["block", digest_col],
            "left",
        )
        partial_nodes = joined.withColumn(id_col, F.coalesce("lowest", id_col)).drop(
            digest_col, "lowest"
        )
    return partial_nodes.filter("is_node").drop("block", "is_node")


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = 256,
    block_rows: int = 2048,
    folder: str | None = None,
) -> PrefixTrie:
    """Build a trie from ``turns`` with ``conv_id``, a sortable ``turn``, ``role`` and ``text``.

    Ids in ``conversations`` that have no turns belong to the root and end there. A task processes
    ``block_rows`` segments of ``segment_turns`` turns at a time. Neither setting affects the result,
    which is materialized under ``folder``.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. A null
    ``turn`` sorts first, ties are broken by role and then text, and duplicate rows count as separate
    turns. Texts are hashed without truncation. Other columns are ignored. If there are no
    conversations, the trie has no root.
    """
    if min(segment_turns, block_rows) < 1:
        raise ValueError("segments and blocks must not be empty")

    def map_blocks(
        rows: DataFrame, func: Callable[[_SegmentBlock], pa.Table], schema: str
    ) -> DataFrame:
        owner_block, next_row_block = (
            F.expr(f"(rank - {offset}) div {block_rows}") for offset in (1, 0)
        )
        assigned = rows.withColumn(
            "block", F.explode(F.sequence(owner_block, next_row_block))
        )
        flagged = assigned.withColumn("borrowed", F.col("block") != owner_block)
        return jobs.map_groups(
            flagged,
            ["block"],
            lambda block: func(_SegmentBlock(block, segment_turns)),
            schema,
        )

    with scratch_folder(turns.sparkSession, "prefix-trie") as scratch_dir:
        symbols = _build_ordered_symbols(turns, scratch_dir)
        if conversations is not None:
            root_rows = conversations.select(
                F.col("conv_id").cast("long"), F.lit(0).alias("position")
            )
            symbols = union_by_name(symbols, root_rows.dropna())
        segments = _build_segments(symbols, segment_turns)
        ranked = add_row_numbers(
            segments, ["symbols", "conv_id"], "rank", folder=scratch_dir
        )

        schema = "conv_id long, level long, saved_chars long, forks long"
        level_savings = map_blocks(
            ranked.filter("level > 0"), _SegmentBlock.gains, schema
        )
        level_desc_window = Window.partitionBy("conv_id").orderBy(F.desc("level"))
        running_totals = {
            name: F.sum(name).over(level_desc_window) for name in _SAVINGS_COLUMNS
        }
        deeper_savings = jobs.materialize(
            level_savings.withColumns({**running_totals, "level": F.col("level") - 1}),
            scratch_dir,
        )
        with_savings = ranked.join(deeper_savings, ["conv_id", "level"], "left").fillna(
            0, _SAVINGS_COLUMNS
        )

        partial_nodes = jobs.materialize(
            map_blocks(with_savings, _SegmentBlock.pieces, _PARTIAL_NODES_SCHEMA),
            scratch_dir,
        )
        partial_nodes = jobs.materialize(
            _resolve_node_ids(partial_nodes, scratch_dir), folder
        )

    node_keys = ["conv_id", "depth", "parent_conv_id"]
    nodes = sum_by(partial_nodes, node_keys, _SUM_COLUMNS).withColumn(
        "n_leaves", F.col("forks") + 1
    )
    return PrefixTrie(
        nodes.select(*node_keys, "n_convs", "n_children", "n_leaves", "saved_chars"),
        partial_nodes.filter(F.size("ends") > 0).select("conv_id", "depth", "ends"),
    )


def nodes_with_turns(
    trie: PrefixTrie, turns: DataFrame, folder: str | None = None
) -> DataFrame:
    """Join each node of the trie built from ``turns`` to its last turn's ``role`` and ``text``.

    The result deduplicates shared prefixes losslessly: a conversation can be reconstructed from the
    path between the root, which has no turn, and its terminal node. Nulls, ties and duplicates are
    handled as in ``build_prefix_trie``. The result is materialized under ``folder``.
    """
    node_keys = ["conv_id", "depth"]
    text_keys = ["conv_id", "symbol"]
    turn_texts = _normalize_turns(turns).select(
        "slot.conv_id", _hash_turn(), "role", "text"
    )
    with scratch_folder(turns.sparkSession, "prefix-trie") as scratch_dir:
        symbols = _build_ordered_symbols(turns, scratch_dir).withColumnRenamed(
            "position", "depth"
        )
        with_symbols = trie.nodes.join(symbols.drop("chars"), node_keys, "left")
        with_texts = join_summary(
            with_symbols,
            deduplicate_by_key(turn_texts, text_keys, "symbol"),
            text_keys,
            "left",
        )
        return jobs.materialize(
            with_texts.select(*trie.nodes.columns, "role", "text"), folder
        )


def _compute_ending_digests(batches: jobs.Batches) -> jobs.Batches:
    def iter_digests():
        chunks = (
            chunk for batch in batches for chunk in zip(*batch.to_pydict().values())
        )
        for (conv_id, depth), node_chunks in itertools.groupby(
            chunks, lambda chunk: chunk[:2]
        ):
            digest = hashlib.sha256()
            for index, (*_, serialized_ids) in enumerate(node_chunks):
                digest.update(b"," * bool(index) + serialized_ids)
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    rows = iter_digests()
    while batch_rows := list(itertools.islice(rows, DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)


def nodes_with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return each node with the SHA-256 of the ascending, comma-separated ids that end there.

    A digest cannot be computed across tasks, so a node's ids stream through one task in chunks.
    """
    node_keys = ["conv_id", "depth"]
    serialized_ids = (
        F.array_join(F.col("ends").cast("array<string>"), ",")
        .cast("binary")
        .alias("listed")
    )
    sorted_endings = trie.endings.repartition(*node_keys).sortWithinPartitions(
        *node_keys, F.array_min("ends")
    )
    schema = "conv_id long, depth long, ends_sha256 string"
    digests = jobs.map_batches(
        sorted_endings.select(*node_keys, serialized_ids),
        _compute_ending_digests,
        schema,
    )
    empty_digest = hashlib.sha256().hexdigest()
    return trie.nodes.join(digests, node_keys, "left").fillna(
        empty_digest, ["ends_sha256"]
    )
