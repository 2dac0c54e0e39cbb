"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration assigns every node a pseudorandom hash and merges it into the lowest-hash node it is known
to be connected to: its neighbours, plus any node reachable within the same chunk of edges. The
graph shrinks by a constant factor per iteration regardless of topology, so a chain of n nodes takes
at most about log n iterations, and a fully contracted component needs no further work. The edges of
a high-degree node stay distributed across many chunks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.workspace import materialize, scratch_folder

# Arrow batches buffered by a task at a time: one million edges at Spark's default batch size.
BATCHES_PER_CHUNK = 100


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node that has an edge to the ``component`` it merges into."""

    def find_chunk_roots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while buffered := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
            chunk = pd.concat(buffered)
            hashes = pd.concat(
                [chunk.set_index(endpoint)[f"lot_{endpoint}"] for endpoint in "ab"]
            )
            hashes = hashes[~hashes.index.duplicated()].sort_values()
            a, b = (hashes.index.get_indexer(chunk[endpoint]) for endpoint in "ab")
            root = np.arange(len(hashes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            root_hashes = hashes.iloc[root]
            yield pd.DataFrame(
                {
                    "node": hashes.index,
                    "root": root_hashes.index,
                    "lot": root_hashes.to_numpy(),
                }
            )

    hashed_edges = edges.withColumns(
        {f"lot_{endpoint}": F.xxhash64(F.lit(iteration), endpoint) for endpoint in "ab"}
    )
    schema = hashed_edges.select("a", "b", "lot_a").toDF("node", "root", "lot").schema
    by_node = hashed_edges.mapInPandas(find_chunk_roots, schema).groupBy("node")
    return by_node.agg(F.min_by("root", F.struct("lot", "root")).alias("component"))


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    non_loop_edges = edges.where(F.col(src_col) != F.col(dst_col))
    endpoints = [
        F.least(src_col, dst_col).alias("a"),
        F.greatest(src_col, dst_col).alias("b"),
    ]
    return non_loop_edges.select(*endpoints).distinct()


def _contract_edges(edges: DataFrame, targets: DataFrame) -> DataFrame:
    remapped = edges.join(targets.toDF("a", "new_a"), "a").join(
        targets.toDF("b", "new_b"), "b"
    )
    return _normalize_edges(remapped, "new_a", "new_b")


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return ``(node, component)`` for every node connected to another node.

    Each component is identified by one of its member nodes.
    """
    with scratch_folder(input_edges.sparkSession, "components") as scratch_dir:
        edges = materialize(
            _normalize_edges(input_edges, src_col, dst_col), scratch_dir
        )
        merge_history: list[DataFrame] = []
        while not merge_history or not edges.isEmpty():
            merge_history.append(
                materialize(_find_merge_targets(edges, len(merge_history)), scratch_dir)
            )
            edges = materialize(_contract_edges(edges, merge_history[-1]), scratch_dir)

        components = merge_history.pop()
        for targets in reversed(merge_history):
            merged = targets.join(
                components.toDF("component", "later"), "component", "left"
            )
            components = merged.select(
                "node", F.coalesce("later", "component").alias("component")
            )
        return materialize(components)
