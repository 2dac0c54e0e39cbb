import math
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import to_multiset
from wardbook.llm.embedding_dedup import IndexSettings, find_near_duplicate_vectors
from wardbook.llm.statements import EMBEDDING_GROUPS_SQL

SCHEMA = "vec_id long, embedding array<double>, node string"


def unit(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = unit(noise - (noise * vectors).sum(axis=-1, keepdims=True) * vectors)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embedding_table(vectors):
    embedding = pa.array(list(vectors), pa.list_(pa.float32()))
    return pa.table({"vec_id": range(len(vectors)), "embedding": embedding})


@pytest.mark.parametrize("options", [{}, {"n_cells": 1}, {"broadcast_values": 32 * 12}])
def test_edges_and_components_match_brute_force(spark, options):
    rng = np.random.default_rng(1)
    originals = unit(rng.standard_normal((200, 32)))
    cluster = [
        make_vectors_at_cosine(rng, originals[0], rng.uniform(0.965, 0.999))
        for _ in range(150)
    ]
    chain = [
        math.cos(0.2 * step) * originals[1] + math.sin(0.2 * step) * originals[2]
        for step in range(12)
    ]
    below_threshold = make_vectors_at_cosine(rng, originals[10:20], 0.9499)
    invalid = [
        None,
        [],
        [0.0] * 32,
        [0.0] * 32,
        [1.0, None],
        [1.0, None],
        [math.nan] * 32,
    ]
    invalid += [[math.inf, 1.0], [math.inf, 1.0]]
    vectors = [
        *originals,
        *cluster,
        *chain,
        *below_threshold,
        *[cluster[0]] * 30,
        50 * originals[3],
        *invalid,
    ]
    embeddings = make_embedding_table(
        [vectors[i] for i in rng.permutation(len(vectors))]
    )

    index = IndexSettings(block_vectors=25, **options)
    actual = find_near_duplicate_vectors(spark.createDataFrame(embeddings), index=index)
    expected = (
        duckdb.connect().register("embeddings", embeddings).sql(EMBEDDING_GROUPS_SQL)
    )
    assert actual.columns == expected.columns
    assert to_multiset(actual) == Counter(expected.fetchall())


def test_index_has_high_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.standard_normal((5000, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(rng, originals, 0.9501)])
    rows = find_near_duplicate_vectors(
        spark.createDataFrame(make_embedding_table(vectors))
    ).collect()
    assert all(
        (r.n_links, r.component_id) in {(1, r.vec_id % 5000), (0, r.vec_id)}
        for r in rows
    )
    assert sum(row.n_links for row in rows) / len(rows) > 0.98


def test_two_level_index_has_high_recall_just_above_threshold(spark):
    rng = np.random.default_rng(3)
    originals = unit(rng.standard_normal((3000, 64)))
    vectors = spark.createDataFrame(
        make_embedding_table(
            [*originals, *make_vectors_at_cosine(rng, originals, 0.9501)]
        )
    )
    index = IndexSettings(n_cells=400, broadcast_values=64 * 40)
    rows = find_near_duplicate_vectors(vectors, index=index).collect()
    assert all(
        (r.n_links, r.component_id) in {(1, r.vec_id % 3000), (0, r.vec_id)}
        for r in rows
    )
    assert sum(row.n_links for row in rows) / len(rows) > 0.97


def test_handles_edge_case_ids_dimensions_and_magnitudes(spark):
    vectors = [
        (4, [1e300, 1e300]),
        (4, [1e300, 1e300]),
        (None, [1e-320, 1e-320]),
        (None, None),
    ]
    vectors += [(2, [1.0, 1.0, 0.0]), (1, [1.0, 1.0, 0.01])]
    df = spark.createDataFrame([(*row, "clash") for row in vectors], SCHEMA)
    assert to_multiset(
        find_near_duplicate_vectors(df, index=IndexSettings(iterations=1))
    ) == {
        (4, 2, 4, True): 2,
        (None, 2, 4, False): 1,
        (None, 0, None, True): 1,
        (2, 1, 1, False): 1,
        (1, 1, 1, True): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
    )
