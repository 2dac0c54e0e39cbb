"""Find near-duplicate embeddings by cosine similarity within the cells of a spherical k-means index.

Based on Abbas et al., "SemDeDup" (2023). Exact duplicates are first collapsed into one node. Each
node is assigned to several of its nearest cells so that pairs across a cell boundary are still
compared, and each pair is counted only in its lowest-numbered shared cell. Comparisons run in
bounded-size tiles, each of which emits only link counts and a spanning forest.

Vectors within half the threshold angle of a centroid form a clique, identified by ``family``. Its
links are counted without pairwise comparison, so a huge near-duplicate cluster takes linear time.

When there are too many centroids to broadcast, the index uses two levels. Only the coarse *region*
centroids go to every task; each region's cells are fitted and searched alongside its vectors.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, linking, ragged
from wardbook.llm.jobs import Batches
from wardbook.operators.components import connected_components
from wardbook.operators.joins import join_summary
from wardbook.operators.ranking import top_n_per_key
from wardbook.workspace import scratch_folder

# Maximum number of vector-centroid similarities that a task holds in memory at once.
_COSINES_PER_STEP = 1 << 21

# Number of regions searched per probe in a two-level index.
_REGIONS_PER_PROBE = 2

_ASSIGNMENT_SCHEMA = (
    "node long, copies long, unit binary, cells array<long>, family long"
)
_LINK_STATS_SCHEMA = "node long, n_links long, root long"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for an index fitted on ``sample_per_cell`` vectors per cell, then applied to all.

    ``n_cells`` defaults to twice the square root of the vector count, which balances assignment and
    comparison costs. ``probes`` is the number of cells per vector; raising it improves recall.
    ``n_cells=1`` gives an exact search: it compares all pairs, in tiles, and finds every link.

    The index uses two levels when the centroids exceed ``broadcast_values`` values in total (32 MB
    by default). ``block_vectors`` bounds task memory and does not affect the result.
    """

    n_cells: int | None = None
    probes: int = 4
    sample_per_cell: int = 40
    iterations: int = 4
    block_vectors: int = 1024
    broadcast_values: int = 1 << 22


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling by its largest magnitude first to avoid over/underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    cells = np.empty((len(unit_vectors), min(k, len(centroids))), np.int64)
    chunk_size = max(1, _COSINES_PER_STEP // len(centroids))
    for start in range(0, len(unit_vectors), chunk_size):
        similarities = unit_vectors[start : start + chunk_size] @ centroids.T
        for nearest in cells[start : start + chunk_size].T:
            nearest[:] = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), nearest] = -np.inf
    return cells


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier centroids, which would split a cluster across cells."""
    chunk_size = max(1, _COSINES_PER_STEP // len(centroids))
    duplicate_masks = []
    for start in range(0, len(centroids), chunk_size):
        is_similar = (
            centroids[start : start + chunk_size] @ centroids[: start + chunk_size].T
            >= threshold
        )
        duplicate_masks.append(np.tril(is_similar, start - 1).any(axis=1))
    return centroids[~np.concatenate(duplicate_masks)]


def _update_centroids(
    centroids: np.ndarray, sums: np.ndarray, threshold: float
) -> np.ndarray:
    """Run one spherical k-means update. Centroids of empty clusters keep their position."""
    updated = np.where(sums.any(axis=1, keepdims=True), sums, centroids)
    return _deduplicate_centroids(_l2_normalize(updated), threshold)


def _accumulate_centroid_sums(
    sums: np.ndarray, batch: pa.RecordBatch, centroids: np.ndarray
) -> None:
    unit_vectors = _l2_normalize(jobs.list_column_to_matrix(batch["vector"]))
    np.add.at(sums, _find_nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors)


def _fit_centroids(
    nodes: DataFrame, n_nodes: int, n_cells: int, threshold: float, index: IndexSettings
) -> np.ndarray:
    """Fit spherical k-means on a sample selected by content hash, so runs are reproducible."""
    hash_range = 1 << 40
    hashed = nodes.select(
        "vector", F.pmod(F.xxhash64("digest"), F.lit(hash_range)).alias("lot")
    )
    seeds = hashed.orderBy("lot").limit(n_cells).toArrow()["vector"]
    centroids = _deduplicate_centroids(
        _l2_normalize(jobs.list_column_to_matrix(seeds)), threshold
    )
    sample = hashed.filter(
        F.col("lot") < hash_range * n_cells * index.sample_per_cell / n_nodes
    )
    with scratch_folder(nodes.sparkSession, "centroids") as scratch_dir:
        sample = jobs.materialize(sample.select("vector"), scratch_dir)
        for _ in range(index.iterations):
            accumulate = partial(_accumulate_centroid_sums, centroids=centroids)
            sums = jobs.aggregate_matrix(sample, centroids.shape, accumulate)
            centroids = _update_centroids(centroids, sums, threshold)
    return centroids


def _half_angle_cosine(threshold: float) -> float:
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _unpack_unit_vectors(table: pa.Table) -> np.ndarray:
    return ragged.unpack(table["unit"], np.float64)[0].reshape(len(table), -1)


def _pack_unit_vectors(unit_vectors: np.ndarray) -> pa.Array:
    return ragged.pack(
        unit_vectors.ravel(), np.arange(len(unit_vectors) + 1) * unit_vectors.shape[1]
    )


def _assign_cells(
    batches: Batches, centroids: np.ndarray, threshold: float, probes: int
) -> Batches:
    for batch in batches:
        unit_vectors = _l2_normalize(jobs.list_column_to_matrix(batch["vector"]))
        cells = _find_nearest_cells(unit_vectors, centroids, probes)
        in_clique = (unit_vectors * centroids[cells[:, 0]]).sum(
            axis=1
        ) >= _half_angle_cosine(threshold)
        yield pa.record_batch(
            {
                "node": batch["node"],
                "copies": batch["copies"],
                "unit": _pack_unit_vectors(unit_vectors),
                "cells": jobs.matrix_to_list_column(cells),
                "family": pa.array(cells[:, 0], mask=~in_clique),
            }
        )


def _fit_region(
    sample: pa.Table, n_cells: int, threshold: float, iterations: int
) -> pa.Table:
    unit_vectors = _unpack_unit_vectors(sample.sort_by("lot"))
    centroids = _deduplicate_centroids(unit_vectors[:n_cells], threshold)
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, _find_nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        centroids = _update_centroids(centroids, sums, threshold)
    region = sample["region"][0]
    cells = region.as_py() * n_cells + np.arange(len(centroids))
    columns = [pa.repeat(region, len(cells)), cells, _pack_unit_vectors(centroids)]
    return pa.table(columns, ["region", "cell", "unit"])


def _search_region(visitors: pa.Table, cells: pa.Table, probes: int) -> pa.Table:
    result = {
        "node": np.empty(0, np.int64),
        "cell": np.empty(0, np.int64),
        "cosine": np.empty(0),
    }
    if len(visitors) and len(cells):
        unit_vectors, centroids = _unpack_unit_vectors(visitors), _unpack_unit_vectors(
            cells := cells.sort_by("cell")
        )
        nearest = _find_nearest_cells(unit_vectors, centroids, probes).T
        result["node"] = np.tile(visitors["node"].to_numpy(), len(nearest))
        result["cell"] = cells["cell"].to_numpy()[nearest.ravel()]
        result["cosine"] = np.concatenate(
            [(unit_vectors * centroids[idx]).sum(axis=1) for idx in nearest]
        )
    return pa.table(result)


def _refine_cell_assignments(
    assignments: DataFrame,
    cells_per_region: int,
    threshold: float,
    index: IndexSettings,
    scratch_dir: str,
) -> DataFrame:
    """Replace the region ids in ``cells`` with the nearest cells within those regions."""
    primary_regions = assignments.select(F.col("cells")[0].alias("region"), "unit")
    sample_size = cells_per_region * index.sample_per_cell
    sample = top_n_per_key(
        primary_regions, ["region"], [F.xxhash64("unit")], sample_size, "lot"
    )
    fit = partial(
        _fit_region,
        n_cells=cells_per_region,
        threshold=threshold,
        iterations=index.iterations,
    )
    centroids = jobs.map_groups(
        sample, ["region"], fit, "region long, cell long, unit binary"
    )

    # Salt large regions to handle skew, replicating their centroids for each salt value.
    queries = assignments.select("node", "unit", F.explode("cells").alias("region"))
    salt_counts = queries.groupBy("region").agg(
        F.ceil(F.count("*") / index.block_vectors).alias("parts")
    )
    node_salt = F.pmod(F.xxhash64("node"), "parts")
    all_salts = F.expr("explode(sequence(0, parts - 1))")
    queries, centroids = (
        join_summary(df, salt_counts, ["region"])
        .withColumn("part", salt)
        .withColumn("part", F.concat_ws("/", "region", "part"))
        for df, salt in ((queries, node_salt), (centroids, all_salts))
    )
    search = partial(_search_region, probes=index.probes)
    schema = "node long, cell long, cosine double"
    candidates = jobs.map_cogroups(
        queries, jobs.materialize(centroids, scratch_dir), "part", search, schema
    )

    ranked = F.sort_array(F.collect_list(F.struct("cosine", "cell")), asc=False)
    top_cells = candidates.groupBy("node").agg(
        F.slice(ranked, 1, index.probes).alias("best")
    )
    nearest = F.col("best")[0]
    clique_id = F.when(nearest.cosine >= _half_angle_cosine(threshold), nearest.cell)
    # Pad with the nearest cell so that every vector has the same number of cells.
    cells = F.concat(
        "best.cell", F.array_repeat(nearest.cell, index.probes - F.size("best"))
    )
    return (
        assignments.join(top_cells, "node")
        .withColumns({"cells": cells, "family": clique_id})
        .drop("best")
    )


def _compare_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked node's link count and component root, skipping links counted elsewhere."""
    unit_vectors = _unpack_unit_vectors(tile)
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("on_left", "on_right")
    )
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    src, dst = np.nonzero(
        np.triu(is_similar, 1) if len(left) + len(right) > len(tile) else is_similar
    )
    src, dst = left[src], right[dst]

    clique_ids = tile["family"].fill_null(-1).to_numpy()
    cells = jobs.list_column_to_matrix(tile["cells"])
    counted_elsewhere = (clique_ids[src] == clique_ids[dst]) & (clique_ids[src] >= 0)
    for src_cells in cells.T:
        lower_cells = np.where(src_cells < tile["group"][0].as_py(), src_cells, -1)[src]
        for dst_cells in cells.T:
            counted_elsewhere |= lower_cells == dst_cells[dst]
    src = src[~counted_elsewhere]
    dst = dst[~counted_elsewhere]

    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, np.append(src, dst), copies[np.append(dst, src)])
    roots = nodes[linking.find_component_roots(len(tile), src, dst)]
    return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
        n_links > 0
    )


def _compute_link_stats(
    nodes: DataFrame,
    width: int,
    n_nodes: int,
    threshold: float,
    index: IndexSettings,
    scratch_dir: str,
) -> DataFrame:
    """Compute partial link counts and local component roots for vectors of dimension ``width``."""
    nodes = nodes.filter(F.col("width") == width)
    n_cells = index.n_cells or math.ceil(2 * math.sqrt(n_nodes))
    cells_per_region = math.ceil(n_cells / max(index.broadcast_values // width, 1))
    centroids = _fit_centroids(
        nodes, n_nodes, math.ceil(n_cells / cells_per_region), threshold, index
    )
    probes = index.probes * (_REGIONS_PER_PROBE if cells_per_region > 1 else 1)
    assign = partial(
        _assign_cells, centroids=centroids, threshold=threshold, probes=probes
    )
    assignments = jobs.map_batches(
        nodes.select("node", "copies", "vector"), assign, _ASSIGNMENT_SCHEMA
    )
    assignments = jobs.materialize(assignments, scratch_dir)
    if cells_per_region > 1:
        assignments = jobs.materialize(
            _refine_cell_assignments(
                assignments, cells_per_region, threshold, index, scratch_dir
            ),
            scratch_dir,
        )

    members = assignments.select(
        "node", "family", F.explode(F.array_distinct("cells")).alias("group")
    )
    members = jobs.materialize(linking.mark_largest_family(members), scratch_dir).drop(
        "family"
    )
    tiles = linking.assign_tiles(members, F.lit(1), index.block_vectors).join(
        assignments, "node"
    )
    compare = partial(_compare_tile, threshold=threshold)
    tile_stats = jobs.map_groups(tiles, linking.TILE_KEY, compare, _LINK_STATS_SCHEMA)

    clique_members = assignments.filter(F.isnotnull("family"))
    by_clique = clique_members.groupBy("family")
    cliques = by_clique.agg(F.sum("copies").alias("n"), F.min("node").alias("root"))
    n_links = (F.col("n") - F.col("copies")).alias("n_links")
    clique_stats = join_summary(clique_members, cliques, ["family"]).select(
        "node", n_links, "root"
    )
    return jobs.materialize(tile_stats.unionByName(clique_stats), scratch_dir)


def find_near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.95, index: IndexSettings = IndexSettings()
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (double precision) is at least ``threshold``.

    Returns each row's ``vec_id``, the number of rows directly linked to it (``n_links``), the lowest
    id in its connected component (``component_id``), and whether it has that id (``kept``). There
    are no false positives, but the index may miss a few links close to the threshold.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked. Only vectors of the same dimension are compared. Repeated rows count as duplicates and
    get the same result. A null id represents a component only if it has no non-null ids. Empty
    input returns no rows. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    spark = vectors.sparkSession
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda value: F.abs(value) < math.inf)
    valid_vector = F.when(
        is_finite & F.exists(embedding, lambda value: value != 0), embedding
    )
    rows = vectors.select(F.col("vec_id").cast("long"), valid_vector.alias("vector"))
    # Use a 128-bit hash of the vector as the join key.
    hashes = (F.xxhash64(F.lit(seed), "vector", F.size("vector")) for seed in range(2))
    rows = rows.withColumn("digest", F.struct(*hashes))

    with scratch_folder(spark, "embeddings") as scratch_dir:
        by_vector = rows.filter(F.isnotnull("vector")).groupBy("digest", "vector")
        nodes = by_vector.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
        )
        node_columns = {
            "node": F.monotonically_increasing_id(),
            "width": F.size("vector"),
        }
        nodes = jobs.materialize(nodes.withColumns(node_columns), scratch_dir)

        stats_by_width = [
            _compute_link_stats(nodes, width, n_nodes, threshold, index, scratch_dir)
            for width, n_nodes in nodes.groupBy("width").count().collect()
        ]
        link_stats = reduce(
            DataFrame.unionByName,
            stats_by_width or [spark.createDataFrame([], _LINK_STATS_SCHEMA)],
        )
        components = connected_components(link_stats, "node", "root")
        labeled_nodes = linking.with_representatives(nodes.drop("vector"), components)
        link_counts = link_stats.groupBy("node").agg(
            F.sum("n_links").alias("to_others")
        )
        results = labeled_nodes.join(link_counts, "node", "left").select(
            "digest",
            (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("n_links"),
            F.col("leader.first_id").alias("component_id"),
        )
        results = jobs.materialize(results)

    component_id = F.coalesce("component_id", "vec_id")
    return rows.join(results, "digest", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
