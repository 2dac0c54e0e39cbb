"""Near-duplicate document detection using weighted MinHash over TF-IDF shingles.

1. Collapse exact duplicates into one node, so each distinct text is counted once.
2. Compute each shingle's document frequency across all nodes. The distinct shingles of each block
   of texts are shuffled to buckets as packed arrays, and counts are returned only for shingles
   that occur in more than one text.
3. Compute signatures with consistent weighted sampling. Texts that share an LSH band key are
   candidates. Texts with too much weight on unique shingles provably cannot match and are skipped.
4. Verify candidates by exact weighted Jaccard similarity. Each is first compared with its band's
   pivot (the text with the highest fraction of shared weight), which links a cluster of any size
   in linear time. Candidates still in different clusters are then compared in tiles, so every
   candidate pair that meets the threshold ends up connected. Pages built from the same template
   share bands without being similar, so each tile first prunes such pairs in bulk, using a matrix
   product that gives an upper bound on their overlap.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, linking, ragged
from wardbook.llm.jobs import CHUNK_BYTES, Batches
from wardbook.llm.weighted_sampling import (
    WeightedSampler,
    compute_band_keys,
    compute_shingles,
)
from wardbook.operators.components import connected_components
from wardbook.operators.joins import join_summary
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.workspace import scratch_folder

# Tolerance so that rounding error does not reject a similarity exactly at the threshold.
_EPSILON = 1e-9

# Safety margin that exceeds any float32 rounding error in an upper bound.
_BOUND_MARGIN = 1.002
_BOUNDS_PER_STEP = 1 << 19
_MAX_BOUND_COLUMNS = 1 << 14

_SHINGLE_COUNT_SCHEMA = "block long, bucket long, hashes binary, counts binary"
_SIGNATURE_SCHEMA = """
    node long, total double, shared double, hashes binary, weights binary, bands array<long>
"""


@dataclass(frozen=True)
class MinHashSettings:
    """Configuration for MinHash near-duplicate detection.

    With the default bands, a pair at the threshold becomes a candidate 99.995% of the time.

    A task holds ``block_bytes`` of text and twice ``tile_shingles`` shingles in memory at a time.
    Neither setting affects the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 25
    band_samples: int = 5
    seed: int = 0
    block_bytes: int = 8 << 20
    tile_shingles: int = 1 << 19


def inverse_document_frequency(doc_freqs: np.ndarray, n_texts: int) -> np.ndarray:
    """Return ``1 + log(n_texts / doc_freqs)``, using ``n_texts`` as the base of the logarithm.

    The result is 2 for a shingle that occurs in one text and 1 for a shingle that occurs in all.

    A large cluster of near duplicates makes its own shingles common. With the natural logarithm, a
    few edits would outweigh all the shared content; with this base, they count at most double.
    """
    return 2 - np.log(doc_freqs) / math.log(max(n_texts, 2))


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _deduplicate_texts(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per distinct ``text``, with its ``node``, ``block`` and ``digest``.

    ``first_id`` is the lowest ``doc_id`` with that text.
    """

    def assign_blocks(batches: Batches) -> Batches:
        block_ids = itertools.count(TaskContext.get().partitionId() << 32)
        for batch in ragged.split_batches_by_size(batches, "text", block_bytes):
            yield batch.append_column(
                "block", pa.array(np.full(len(batch), next(block_ids)))
            )

    distinct = (
        jobs.select_id_and_text(docs)
        .groupBy("text")
        .agg(F.min("doc_id").alias("first_id"))
    )
    blocks = jobs.map_batches(
        distinct, assign_blocks, "text binary, first_id long, block long"
    )
    return blocks.withColumns(
        {
            "node": F.monotonically_increasing_id(),
            "digest": _digest(F.col("text")),
            "n_bytes": F.octet_length("text"),
        }
    )


def _count_shingles_per_block(batches: Batches, width: int, n_buckets: int) -> Batches:
    """Yield each block's distinct shingles and local document frequencies, one row per bucket."""
    for batch in batches:
        block_offsets = ragged.run_offsets(batch["block"].to_numpy())
        for start, end in zip(block_offsets, block_offsets[1:]):
            chunks = ragged.split_batches_by_size(
                [batch[start:end]], "text", CHUNK_BYTES // 2
            )
            shingles = np.sort(
                np.concatenate(
                    [compute_shingles(chunk["text"], width)[0] for chunk in chunks]
                )
            )
            runs = ragged.run_offsets(shingles)
            hashes = shingles[runs[:-1]]
            counts = np.diff(runs).astype(np.uint32)
            buckets = ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
            bucket_offsets = ragged.run_offsets(buckets)
            yield pa.record_batch(
                {
                    "block": pa.repeat(batch["block"][start], len(bucket_offsets) - 1),
                    "bucket": buckets[bucket_offsets[:-1]],
                    "hashes": ragged.pack(hashes, bucket_offsets),
                    "counts": ragged.pack(counts, bucket_offsets),
                }
            )


def _merge_bucket_counts(packets: pa.Table) -> pa.Table:
    """Replace per-block counts with corpus-wide counts, dropping shingles unique to one text."""
    hashes, offsets = ragged.unpack(packets["hashes"], np.uint64)
    codes = pd.factorize(hashes)[0]
    totals = np.bincount(codes, ragged.unpack(packets["counts"], np.uint32)[0])[codes]
    shared = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared, offsets)
    merged = packets.select(["block", "bucket"])
    merged = merged.append_column("hashes", ragged.pack(hashes[shared], offsets))
    merged = merged.append_column(
        "counts", ragged.pack(totals[shared].astype("i8"), offsets)
    )
    return merged.filter(np.diff(offsets) > 0)


def _compute_block_signatures(
    texts: pa.Table, frequencies: pa.Table, n_texts: int, settings: MinHashSettings
) -> pa.Table:
    """Compute the band keys and shared shingles of each text that could reach the threshold."""
    shared_hashes, first_indices = np.unique(
        ragged.unpack(frequencies["hashes"], np.uint64)[0], return_index=True
    )
    doc_freqs = ragged.unpack(frequencies["counts"], np.int64)[0][first_indices]
    index = pd.Index(shared_hashes)
    idf = inverse_document_frequency(np.append(doc_freqs, 1), n_texts)
    sampler = WeightedSampler(settings.n_bands * settings.band_samples, settings.seed)

    signatures = []
    for batch in ragged.split_batches_by_size(
        texts.to_batches(), "text", CHUNK_BYTES // 2
    ):
        hashes, counts, offsets = compute_shingles(
            batch["text"], settings.shingle_words
        )
        positions = index.get_indexer(hashes)
        weights, is_shared = (counts * idf[positions]).astype(
            np.float32
        ), positions >= 0
        total, shared = (
            ragged.row_sums(w, offsets) for w in (weights, weights * is_shared)
        )
        for row in np.flatnonzero(shared >= (settings.threshold - _EPSILON) * total):
            row_slice = slice(offsets[row], offsets[row + 1])
            bands = compute_band_keys(
                sampler.samples(hashes[row_slice], weights[row_slice]), settings.n_bands
            )
            vector = (
                values[row_slice][is_shared[row_slice]].tobytes()
                for values in (hashes, weights)
            )
            signatures.append(
                (batch["node"][row].as_py(), total[row], shared[row], *vector, bands)
            )
    types = dict(node=pa.int64(), total=pa.float64(), shared=pa.float64())
    types |= dict(hashes=pa.binary(), weights=pa.binary(), bands=pa.list_(pa.int64()))
    return pa.Table.from_struct_array(pa.array(signatures, pa.struct(types)))


def _compute_signatures(
    texts: DataFrame, settings: MinHashSettings, scratch_dir: str
) -> DataFrame:
    n_texts, n_bytes = texts.agg(F.count("*"), F.sum("n_bytes")).first()
    n_buckets = math.ceil(2 * (n_bytes or 1) / settings.block_bytes)
    count_shingles = partial(
        _count_shingles_per_block, width=settings.shingle_words, n_buckets=n_buckets
    )
    block_counts = jobs.map_batches(
        texts.select("block", "text"), count_shingles, _SHINGLE_COUNT_SCHEMA
    )
    frequencies = jobs.map_groups(
        block_counts, ["bucket"], _merge_bucket_counts, _SHINGLE_COUNT_SCHEMA
    )
    frequencies = jobs.materialize(frequencies, scratch_dir)

    signature_fn = partial(
        _compute_block_signatures, n_texts=n_texts, settings=settings
    )
    blocks = texts.select("block", "node", "text")
    signatures = jobs.map_cogroups(
        blocks, frequencies, "block", signature_fn, _SIGNATURE_SCHEMA
    )
    return jobs.materialize(
        signatures.withColumn("size", F.octet_length("hashes") / 8), scratch_dir
    )


def _build_sqrt_weight_matrix(
    codes: np.ndarray, weights: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build a matrix, one row per text, whose row dot products are upper bounds on text overlap.

    The bound follows from ``min(a, b) <= sqrt(a) * sqrt(b)``. It also holds for sums of weights, so
    shingles may share a column. The most common shingles collide only with rare ones.
    """
    doc_freqs = np.bincount(codes)
    n_texts = len(offsets) - 1
    width = 1 + min(
        np.count_nonzero(doc_freqs > 1), 3 * len(codes) // n_texts, _MAX_BOUND_COLUMNS
    )
    column = np.empty(len(doc_freqs), np.int64)
    column[np.argsort(-doc_freqs)] = np.arange(len(doc_freqs)) % width
    cells = ragged.owners(offsets) * width + column[codes]
    sums = np.bincount(cells, weights * (doc_freqs > 1)[codes], n_texts * width)
    return np.sqrt(sums.astype(np.float32)).reshape(n_texts, width)


def _find_candidates(
    sqrt_weights: np.ndarray,
    total: np.ndarray,
    probes: np.ndarray,
    right_rows: np.ndarray,
    threshold: float,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the ``right_rows`` that pass the upper-bound filter.

    Self-matches are excluded, and probes with no candidates are skipped.
    """
    min_overlap = (total * threshold / (1 + threshold) / _BOUND_MARGIN).astype(
        np.float32
    )
    right_matrix = sqrt_weights[right_rows].T
    step = max(_BOUNDS_PER_STEP // max(len(right_rows), 1), 1)
    for start in range(0, len(probes), step):
        chunk = probes[start : start + step]
        is_candidate = (
            sqrt_weights[chunk] @ right_matrix
            >= min_overlap[chunk, None] + min_overlap[right_rows]
        )
        is_candidate &= chunk[:, None] != right_rows
        for row in np.flatnonzero(is_candidate.any(axis=1)):
            yield chunk[row], right_rows[is_candidate[row]]


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Return enough edges to connect the tile's clusters (``family``) that share a similar pair."""
    hashes, offsets = ragged.unpack(tile["hashes"], np.uint64)
    weights = ragged.unpack(tile["weights"], np.float32)[0]
    sizes = np.diff(offsets)
    codes, unique_hashes = pd.factorize(hashes)
    total, settled, on_left, on_right = (
        tile[name].to_numpy() for name in ("total", "settled", "on_left", "on_right")
    )
    cluster_ids = tile["family"].to_numpy().copy()
    probed = np.zeros(len(tile), bool)

    def meets_threshold(
        overlap: np.ndarray, probe: int, candidates: np.ndarray
    ) -> np.ndarray:
        return overlap >= (threshold - _EPSILON) * (
            total[probe] + total[candidates] - overlap
        )

    edges = []
    probe_weights = np.zeros(len(unique_hashes), np.float32)
    sqrt_weights = _build_sqrt_weight_matrix(codes, weights, offsets)
    sides = np.flatnonzero(on_left & ~settled), np.flatnonzero(on_right)
    for probe, candidates in _find_candidates(sqrt_weights, total, *sides, threshold):
        candidates = candidates[
            ~probed[candidates] & (cluster_ids[candidates] != cluster_ids[probe])
        ]
        probed[probe] = True
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        candidate_positions = ragged.concat_ranges(
            offsets[candidates], sizes[candidates]
        )
        probe_weights[codes[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[codes[candidate_positions]], weights[candidate_positions]
        )
        probe_weights[codes[probe_slice]] = 0

        overlap = ragged.row_sums(
            min_weights, ragged.lengths_to_offsets(sizes[candidates])
        )
        matched_clusters = set(
            cluster_ids[
                candidates[meets_threshold(overlap, probe, candidates)]
            ].tolist()
        )
        edges += [(cluster_ids[probe], other) for other in matched_clusters]
        cluster_ids[
            ragged.is_in(cluster_ids, np.fromiter(matched_clusters, np.int64))
        ] = cluster_ids[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"])


def _build_signature_tiles(
    members: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    tiles = linking.assign_tiles(members, F.col("size"), settings.tile_shingles)
    return tiles.join(signatures.drop("bands", "size"), "node")


def _verify_candidate_links(
    members: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    verify = partial(_verify_tile, threshold=settings.threshold)
    tiles = _build_signature_tiles(members, signatures, settings)
    return jobs.map_groups(tiles, linking.TILE_KEY, verify, "one long, other long")


def _find_components(
    signatures: DataFrame, settings: MinHashSettings, scratch_dir: str
) -> DataFrame:
    shared_ratio = (F.col("shared") / F.col("total")).alias("typical")
    band_members = signatures.select(
        "node", "size", shared_ratio, F.explode("bands").alias("band")
    )
    bands = band_members.groupBy("band").agg(
        F.max(F.struct("typical", "node", "size")).alias("pivot"),
        # Bands with identical members get the same group key, so they are searched only once.
        F.bit_xor(F.xxhash64("node")).alias("group"),
    )
    non_pivots = join_summary(band_members, bands, ["band"]).where(
        F.col("node") != F.col("pivot.node")
    )
    non_pivots = jobs.materialize(
        non_pivots.select("group", "pivot", "node", "size").distinct(), scratch_dir
    )

    endpoints = F.array(F.struct("node", "size"), F.struct("pivot.node", "pivot.size"))
    pivot_groups = non_pivots.select(
        F.col("pivot.node").alias("group"), F.inline(endpoints)
    ).distinct()
    pivot_groups = pivot_groups.withColumns(
        {"family": F.col("node"), "settled": F.col("node") != F.col("group")}
    )
    components = connected_components(
        _verify_candidate_links(pivot_groups, signatures, settings), "one", "other"
    )

    cluster_id = F.coalesce("component", "node").alias("family")
    members = non_pivots.join(components, "node", "left").select(
        "group", "node", "size", cluster_id
    )
    members = jobs.materialize(linking.mark_largest_family(members), scratch_dir)
    extra_edges = jobs.materialize(
        _verify_candidate_links(members, signatures, settings), scratch_dir
    )
    if extra_edges.isEmpty():
        return components
    return connected_components(extra_edges.union(components), "one", "other")


def _cluster_texts(
    docs: DataFrame, settings: MinHashSettings, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Cluster the distinct texts and return their cluster assignments and signatures.

    Each assignment has the cluster's ``class_id`` and its representative node, ``leader``.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = jobs.materialize(
        _deduplicate_texts(docs, settings.block_bytes), scratch_dir
    )
    signatures = _compute_signatures(texts, settings, scratch_dir)
    components = _find_components(signatures, settings, scratch_dir)
    clusters = linking.with_representatives(
        texts.select("node", "first_id", "digest"), components
    )
    representative_cols = [
        F.col("leader.first_id").alias("class_id"),
        F.col("leader.node").alias("leader"),
    ]
    return clusters.select("node", "digest", *representative_cols), signatures


def _compare_with_representative(tile: pa.Table) -> pa.Table:
    """Compute each member's similarity to the representative, the only row not ``settled``.

    Return no rows if the tile does not contain the representative.
    """
    hashes, offsets = ragged.unpack(tile["hashes"], np.uint64)
    weights = ragged.unpack(tile["weights"], np.float32)[0]
    total = tile["total"].to_numpy()
    is_member = tile["settled"].to_numpy()
    rep_row = is_member.argmin()
    rep_slice = slice(offsets[rep_row], offsets[rep_row + 1])
    rep_weights = np.append(weights[rep_slice], 0)[
        pd.Index(hashes[rep_slice]).get_indexer(hashes)
    ]
    overlap = ragged.row_sums(np.minimum(rep_weights, weights), offsets)
    similarity = (overlap / (total + total[rep_row] - overlap)).round(6)
    scores = pa.table({"node": tile["node"], "similarity": similarity})
    return scores.filter(is_member & ~is_member[rep_row])


def _with_similarity(
    clusters: DataFrame, signatures: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Add each text's ``similarity`` to its representative. Large clusters span multiple tiles."""
    endpoints = F.explode(F.array("node", "leader")).alias("node")
    members = (
        clusters.where("node != leader")
        .select(F.col("leader").alias("group"), endpoints)
        .distinct()
    )
    members = members.withColumn("settled", F.col("node") != F.col("group"))
    tiles = _build_signature_tiles(
        members.join(signatures.select("node", "size"), "node"), signatures, settings
    )
    schema = "node long, similarity double"
    scores = jobs.map_groups(
        tiles, linking.TILE_KEY, _compare_with_representative, schema
    )
    return clusters.join(scores, "node", "left").fillna({"similarity": 1.0})


def find_near_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``kept`` and ``similarity`` for each input row.

    A cluster is a connected component of the pairs whose similarity meets the threshold. Its
    ``class_id`` is its lowest ``doc_id``, and that document is the representative, marked ``kept``.
    ``similarity`` is the weighted Jaccard similarity to the representative, rounded to six
    decimals. It is below the threshold when the two are only linked transitively.

    Matching ignores case and spacing. Null, empty and blank texts form one cluster, and a text
    shorter than a shingle matches only texts with the same words. Texts of any length are compared
    in full, using about six times their size in memory. Duplicate rows get the same result, and a
    null id represents a cluster only if it has no other id. Empty input returns no rows. Other
    columns are ignored.
    """
    with scratch_folder(docs.sparkSession, "minhash") as scratch_dir:
        clusters, signatures = _cluster_texts(docs, settings, scratch_dir)
        clusters = jobs.materialize(
            _with_similarity(
                jobs.materialize(clusters, scratch_dir), signatures, settings
            )
        )
    doc_digests = jobs.select_id_and_text(docs).select(
        "doc_id", _digest(F.col("text")).alias("digest")
    )
    is_representative = (F.col("node") == F.col("leader")) & F.col("doc_id").eqNullSafe(
        F.col("class_id")
    )
    clustered_docs = doc_digests.join(clusters, "digest")
    return clustered_docs.select(
        "doc_id", "class_id", is_representative.alias("kept"), "similarity"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, with all its columns unchanged.

    See ``find_near_duplicate_clusters`` for how clusters are defined.
    """
    with scratch_folder(docs.sparkSession, "minhash") as scratch_dir:
        clusters, _ = _cluster_texts(docs, settings, scratch_dir)
        join_key = F.struct(F.col("class_id").alias("id"), "digest").alias("key")
        representatives = jobs.materialize(
            clusters.where("node = leader").select(join_key)
        )
    doc_id = F.col("document.doc_id").cast("long")
    digest = _digest(jobs.text_bytes())
    keyed_docs = jobs.nest_document(docs).withColumn(
        "key", F.struct(doc_id.alias("id"), digest.alias("digest"))
    )
    return jobs.unnest_document(
        deduplicate_by_key(
            keyed_docs.join(representatives, "key", "left_semi"), ["key"], "key"
        )
    )
