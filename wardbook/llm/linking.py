"""Helpers for pairwise comparison within groups of any size and for clustering the linked nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.joins import join_summary

TILE_KEY = ["group", "left_block", "right_block"]


def mark_largest_family(members: DataFrame) -> DataFrame:
    """Add a ``settled`` flag for the members of the largest ``family`` in each ``group``."""
    family_sizes = (
        members.filter(F.isnotnull("family")).groupBy("group", "family").count()
    )
    largest = family_sizes.groupBy("group").agg(
        F.max(F.struct("count", "family")).alias("largest")
    )
    in_largest = F.coalesce(F.col("family") == F.col("largest.family"), F.lit(False))
    flagged = join_summary(members, largest, ["group"], "left").withColumn(
        "settled", in_largest
    )
    return flagged.drop("largest")


def assign_tiles(members: DataFrame, size: Column, block_size: int) -> DataFrame:
    """Assign the members of each ``group`` to tiles so each pair is compared in exactly one tile.

    Members are hash-partitioned by ``node`` into blocks whose ``size`` sums to about
    ``block_size``. A tile pairs two blocks, or one block with itself, so no task holds a whole large
    group and pairs are never materialized as rows. ``settled`` members need no comparison with each
    other: in a large group they get separate blocks, paired only with the other members' blocks.
    """
    totals = members.groupBy("group").agg(
        F.sum(size).alias("all"), F.sum(F.when(~F.col("settled"), size)).alias("open")
    )
    settled_block_count = F.ceil((F.col("all") - F.col("open")) / block_size)
    block_counts = totals.filter(F.isnotnull("open")).select(
        "group",
        F.ceil(F.col("open") / block_size).alias("n_open"),
        F.when(F.col("all") > block_size, settled_block_count)
        .otherwise(0)
        .alias("n_apart"),
    )

    n_open = F.col("n_open")
    n_settled = F.col("n_apart")
    node_hash = F.xxhash64("node")
    in_settled_block = F.col("settled") & (n_settled > 0)
    block = F.when(in_settled_block, n_open + F.pmod(node_hash, n_settled)).otherwise(
        F.pmod(node_hash, n_open)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_settled_block, n_open).otherwise(n_open + n_settled) - 1
    )
    assignments = join_summary(members, block_counts, ["group"]).withColumn(
        "block", block
    )
    return assignments.withColumn("partner", F.explode(paired_blocks)).select(
        *members.columns,
        F.least("block", "partner").alias("left_block"),
        F.greatest("block", "partner").alias("right_block"),
        (F.col("block") <= F.col("partner")).alias("on_left"),
        (F.col("block") >= F.col("partner")).alias("on_right"),
    )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each node of a tile (0 to ``n_nodes - 1``) to the lowest in its connected component."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def with_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's component representative, the node with the lowest ``first_id``, as ``leader``.

    Nodes missing from ``components`` represent themselves. Null ids sort last; ``digest`` breaks ties.
    """
    sort_key = F.struct(
        F.isnull("first_id").alias("unnamed"), "first_id", "digest", "node"
    )
    linked_nodes = nodes.join(components, "node").select(
        "node", "component", sort_key.alias("rank")
    )
    representatives = linked_nodes.groupBy("component").agg(
        F.min("rank").alias("leader")
    )
    labeled_nodes = join_summary(linked_nodes, representatives, ["component"]).select(
        "node", "leader"
    )
    return nodes.join(labeled_nodes, "node", "left").withColumn(
        "leader", F.coalesce("leader", sort_key)
    )
