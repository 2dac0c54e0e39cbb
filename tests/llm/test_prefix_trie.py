"""Test the prefix trie against a brute-force reference. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, index_by_key
from wardbook.llm.prefix_trie import (
    build_prefix_trie,
    nodes_with_ending_digests,
    nodes_with_turns,
)
from wardbook.llm.queries import build_trie_nodes
from wardbook.llm.range_minimum import SparseTable
from wardbook.llm.statements import TRIE_NODES_SQL

TURN_SCHEMA = "conv_id:bigint turn:int role text"


def digest(ids):
    return hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()


def build_conversation_paths(turns, empty_conv_ids=()):
    paths = defaultdict(tuple, dict.fromkeys(empty_conv_ids, ()))
    normalized_turns = [
        (c, t is not None, t or 0, r or "", x or "")
        for c, t, r, x in turns
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(normalized_turns):
        paths[conv_id] += ((role, text),)
    return dict(paths)


def brute_force_trie(paths):
    ids_by_prefix = defaultdict(list)
    for conv_id, path in paths.items():
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
    parents = [prefix[:-1] for prefix in ids_by_prefix if prefix]

    def build_node_row(prefix, ids):
        subtree = [other for other in ids_by_prefix if other[: len(prefix)] == prefix]
        return (
            min(ids),
            len(prefix),
            min(ids_by_prefix[prefix[:-1]]) if prefix else None,
            len(ids),
            parents.count(prefix),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            digest(conv_id for conv_id in ids if paths[conv_id] == prefix),
        )

    return {build_node_row(prefix, ids): 1 for prefix, ids in ids_by_prefix.items()}


def make_overlapping_turns(seed):
    """Generate shuffled turns that include nulls, tied turn numbers and duplicate rows.

    Using few distinct messages makes duplicate conversations, shared prefixes and branches common.
    """
    rng = random.Random(seed)
    messages = [("user", "hi"), ("user", "é😀"), ("use", "rhi"), (None, ""), ("", None)]
    base_path = rng.choices(messages, k=11)
    turns = [(None, 0, "user", "of nobody")]
    for conv_id in rng.sample(range(-40, 400), 70):
        prefix = base_path[: rng.choice([0, 1, 2, 4, 6, 11, 11])]
        path = prefix + rng.choices(messages, k=rng.randrange(3))
        turns += [
            (conv_id, 3 * position - 4, *message)
            for position, message in enumerate(path)
        ]
    for conv_id, turn, *message in rng.sample(turns, 12):
        turns.append(
            (conv_id, rng.choice([turn, None]), *rng.choice([message, *messages[:2]]))
        )
    return rng.sample(turns, len(turns))


@given(st.lists(st.integers(0, 4), min_size=1, max_size=40), st.integers(0, 5))
def test_sparse_table_matches_linear_scan(values, threshold):
    table = SparseTable(np.array(values))
    indices = np.arange(len(values))

    def run_length(subarray):
        return next(
            (n for n, value in enumerate(subarray) if value < threshold), len(subarray)
        )

    assert list(table.run_from(indices + 1, threshold)) == [
        run_length(values[i + 1 :]) for i in indices
    ]
    assert list(table.run_up_to(indices, threshold)) == [
        run_length(values[i::-1]) for i in indices
    ]
    first, last = np.triu_indices(len(values))
    assert list(table.minimum(first, last)) == [
        min(values[i : j + 1]) for i, j in zip(first, last)
    ]


def test_trie_and_reference_sql_match_hand_computed_example(spark):
    rows = [(c, 0, "user", "Hello") for c in (7, 3, 12, 5)]
    rows += [
        (7, 1, "assistant", "Hi"),
        (12, 1, "assistant", "Hi"),
        (5, 1, "assistant", "Yes?"),
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows)
    members_df = create_df(spark, "conv_id:int", zip([3, 5, 7, 9, 12]))
    expected = {
        (3, 0, None, 5, 1, 2, 17, digest([9])),
        (3, 1, 3, 4, 2, 2, 17, digest([3])),
        (7, 2, 3, 2, 0, 1, 2, hashlib.sha256(b"7,12").hexdigest()),
        (5, 2, 3, 1, 0, 1, 0, digest([5])),
    }
    assert set(to_multiset(build_trie_nodes(turns_df, members_df))) == expected
    conn = duckdb.connect().register("turns", turns_df.toArrow())
    conn.register("members", members_df.toArrow())
    assert set(conn.sql(TRIE_NODES_SQL).fetchall()) == expected


@pytest.mark.parametrize(
    ("segment_turns", "block_rows"), [(256, 2048), (1, 1), (2, 5), (3, 16)]
)
def test_trie_is_independent_of_segment_and_block_size(
    spark, segment_turns, block_rows
):
    turns = make_overlapping_turns(block_rows)
    empty_conv_ids = [-99, 1000]
    turns += [(conv_id, 0, "user", "long " * 100_000) for conv_id in (500, 501)]
    conflicting_cols = dict.fromkeys(
        ["slot", "count", "level", "rank", "position"], F.lit("unrelated")
    )
    trie = build_prefix_trie(
        create_df(spark, TURN_SCHEMA, turns)
        .withColumns(conflicting_cols)
        .repartition(3),
        create_df(spark, "conv_id:int", zip([*empty_conv_ids, 1000, 500, None])),
        segment_turns,
        block_rows,
    )
    paths = build_conversation_paths(turns, empty_conv_ids)
    assert to_multiset(nodes_with_ending_digests(trie)) == brute_force_trie(paths)
    id_chunks = [row.ends for row in trie.endings.collect()]
    assert (
        sorted(sum(id_chunks, [])) == sorted(paths)
        and max(map(len, id_chunks)) <= block_rows
    )


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rows = make_overlapping_turns(3) + [
        (conv_id, 0, "user", "long " * 100_000) for conv_id in (500, 501)
    ]
    turns_df = create_df(spark, TURN_SCHEMA, rows).withColumns(
        dict.fromkeys(["symbol", "depth"], F.lit(0))
    )
    trie = build_prefix_trie(
        turns_df, create_df(spark, "conv_id:int", [(1000,)]), block_rows=16
    )
    nodes = index_by_key(nodes_with_turns(trie, turns_df), "conv_id", "depth")

    def get_path(conv_id, depth):
        node = nodes[conv_id, depth]
        return (
            (*get_path(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    reconstructed = {
        conv_id: get_path(*node)
        for *node, ends in trie.endings.collect()
        for conv_id in ends
    }
    assert reconstructed == build_conversation_paths(rows, [1000])
    assert len(nodes) == len(brute_force_trie(reconstructed))
    assert nodes[min(reconstructed), 0][-2:] == (None, None)


def test_empty_input_returns_no_nodes(spark):
    turns_df = create_df(spark, TURN_SCHEMA, [])
    assert build_trie_nodes(turns_df).collect() == []
    assert nodes_with_turns(build_prefix_trie(turns_df), turns_df).collect() == []
