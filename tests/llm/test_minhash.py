import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    brute_force_components,
    make_prose,
    words,
)
from wardbook.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from wardbook.llm.weighted_sampling import WeightedSampler, mix64


@pytest.mark.parametrize("size", [5, 700])
@pytest.mark.parametrize("change", [0.1, 0.5, 2.0])
def test_sample_collision_rate_approximates_weighted_jaccard(size, change):
    rng = np.random.default_rng(size)
    sampler = WeightedSampler(4000)
    hashes = mix64(np.arange(size, dtype=np.uint64))
    weights_a = rng.uniform(1, 6, size)
    weights_b = weights_a * rng.lognormal(0, change, size)
    similarity = np.minimum(weights_a, weights_b)[1:].sum() / (
        weights_a[0] + np.maximum(weights_a, weights_b)[1:].sum()
    )
    collisions = sampler.samples(hashes, weights_a) == sampler.samples(
        hashes[1:], weights_b[1:]
    )
    assert collisions.mean() == pytest.approx(similarity, abs=0.03)


def brute_force_clusters(texts):
    """Compare all pairs to find each row's cluster and its similarity to that cluster's first row."""
    shingle_counts = {}
    for text in {text or "" for text in texts}:
        tokens = text.lower().split()
        shingle_counts[text] = Counter(
            tuple(tokens[i : i + 5]) for i in range(max(1, len(tokens) - 4))
        )
    doc_freq = Counter(
        shingle for shingles in shingle_counts.values() for shingle in shingles
    )
    idf = {
        shingle: 2 - math.log(count, len(shingle_counts))
        for shingle, count in doc_freq.items()
    }
    weights = [
        {s: count * idf[s] for s, count in shingle_counts[text or ""].items()}
        for text in texts
    ]

    def weighted_jaccard(a, b):
        left, right = weights[a], weights[b]
        overlap = sum(
            min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
        )
        return overlap / (sum(left.values()) + sum(right.values()) - overlap)

    pairs = itertools.combinations(range(len(texts)), 2)
    clusters = brute_force_components(
        range(len(texts)), [pair for pair in pairs if weighted_jaccard(*pair) >= 0.8]
    )
    return clusters, {
        doc_id: weighted_jaccard(doc_id, cluster_id)
        for doc_id, cluster_id in clusters.items()
    }


def assert_clusters_match(actual, clusters, similarities):
    rows = actual.collect()
    expected = Counter(
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in clusters.items()
    )
    assert Counter(row[:3] for row in rows) == expected
    assert {row.doc_id: row.similarity for row in rows} == pytest.approx(
        similarities, abs=1e-6
    )


def apply_random_edits(rng, original, n_edits):
    edited = list(original)
    for position in rng.sample(range(len(edited)), n_edits):
        edited[position] += rng.choice(["x", "y"])
    return edited


@pytest.mark.parametrize(
    "settings",
    [MinHashSettings(), MinHashSettings(block_bytes=20_000, tile_shingles=2500)],
)
def test_clusters_match_brute_force(spark, settings):
    rng = random.Random(8)
    template = words(rng, 150)
    chain = [words(rng, 200)]
    long_doc = words(rng, 20_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    word_lists = [
        apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(120)
    ] + chain
    for original in (words(rng, 200) for _ in range(40)):
        word_lists += [original, apply_random_edits(rng, original, rng.randint(1, 8))]
    word_lists += [template[:80] + words(rng, 60) for _ in range(20)]
    word_lists += [
        long_doc,
        apply_random_edits(rng, long_doc, 100),
        long_doc[:10_000] + words(rng, 10_000),
    ]
    texts = [
        *map(" ".join, word_lists),
        *EDGE_CASE_TEXTS,
        "One\n",
        "one two",
        "\n".join(chain[0]).upper(),
    ]
    rng.shuffle(texts)

    expected, similarities = brute_force_clusters(texts)
    assert 50 < len(set(expected.values())) < len(texts) - 100
    actual = find_near_duplicate_clusters(
        documents(spark, texts, node="clash"), settings
    )
    assert_clusters_match(actual, expected, similarities)


def test_clusters_of_templated_pages_match_brute_force(spark):
    rng = random.Random(4)
    template = words(rng, 300)
    texts = [
        " ".join(apply_random_edits(rng, template, rng.choice([3, 7, 7, 7])))
        for _ in range(250)
    ]
    expected, similarities = brute_force_clusters(texts)
    assert 150 < len(set(expected.values())) < 250
    actual = find_near_duplicate_clusters(documents(spark, texts))
    assert_clusters_match(actual, expected, similarities)


def test_keeps_one_row_per_cluster_with_all_columns(spark):
    text_a, text_b, text_c = (make_prose(random.Random(seed), 8) for seed in range(3))
    texts = [
        text_a,
        text_a,
        text_a + " more",
        text_b,
        text_c,
        text_c + " more",
        None,
        "",
    ]
    ids = [1, 1, None, 1, None, None, 5, 6]
    docs = documents(spark, texts, ids, key="mine", document="mine")
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    rows = [
        (r.doc_id, r.text and r.text.removesuffix(" more"), r.key)
        for r in deduped_df.collect()
    ]
    expected = [(1, text_a), (1, text_b), (None, text_c), (5, None)]
    assert Counter(rows) == Counter((*row, "mine") for row in expected)


def test_empty_input_returns_no_clusters(spark):
    assert find_near_duplicate_clusters(documents(spark, [])).collect() == []
