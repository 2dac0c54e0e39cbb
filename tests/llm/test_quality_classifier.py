import random
from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import to_multiset, index_by_key, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    binary,
    documents,
    make_junk_text,
    make_prose,
    make_unseen_junk_texts,
)
from wardbook.llm import queries
from wardbook.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    filter_by_quality_score,
    score_quality,
    compute_text_statistics,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((20, 3))
    bandwidths = np.array([1.0, 2.0, 4.0])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    kernel = np.exp(-(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_isotonic_regression_pools_adjacent_violators_by_weight():
    fitted = fit_isotonic_regression(
        np.array([0, 1, 0, 3, 1]), np.array([2, 1, 3, 3, 2])
    )
    assert fitted.tolist() == [0, 0.25, 0.25, 0.8, 0.8]


def test_holdout_predictions_are_accurate_and_calibrated(spark, sample_dir):
    scored = index_by_key(queries.quality_scores(spark, sample_dir), "doc_id")
    labels = {row["doc_id"]: row["quality"] for row in read_rows(sample_dir, "labels")}
    holdout = [
        (scored[doc_id], label)
        for doc_id, label in labels.items()
        if scored[doc_id].held_out
    ]
    assert len(scored) == len(read_rows(sample_dir, "documents")) and len(holdout) > 50
    assert np.mean([row.predicted == label for row, label in holdout]) > 0.95
    assert np.mean([(row.score - label) ** 2 for row, label in holdout]) < 0.04


def test_distributed_fit_matches_ridge_solution_and_scores_edge_case_rows(spark):
    rng = random.Random(2)
    texts = [
        make_prose(rng) if index % 3 else make_junk_text(rng) for index in range(300)
    ]
    targets = np.arange(200) % 3 > 0
    label_rows = [
        *enumerate(targets.astype(int).tolist()),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(
        documents(spark, texts, label=1),
        spark.createDataFrame(label_rows, LABEL_SCHEMA),
    )

    features = model.features(compute_text_statistics(binary(texts[:200])))
    residual = targets - targets.mean() - features @ model.weights
    assert features.T @ residual == pytest.approx(0.1 * model.weights, abs=1e-8)

    holdout_df = documents(spark, texts[200:], range(200, 300), score="mine")
    filtered_df = filter_by_quality_score(holdout_df, model, threshold=0.3)
    assert to_multiset(filtered_df) == to_multiset(holdout_df.filter("doc_id % 3 > 0"))
    edge_case_df = score_quality(
        documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS)), model
    )
    scores = to_multiset(edge_case_df.select("text", "score"))
    assert set(scores.values()) == {2} and all(0 <= score <= 1 for _, score in scores)
    assert score_quality(documents(spark, []), model).collect() == []


def test_out_of_distribution_junk_scores_low(spark, sample_dir):
    model = queries.train_quality_model(spark, sample_dir)
    assert (
        model.probability(
            compute_text_statistics(binary(make_unseen_junk_texts()))
        ).max()
        < 0.1
    )


def test_scores_match_brute_force_leave_one_out_calibration(spark):
    rng = random.Random(3)
    texts = [
        make_prose(rng) if index % 2 else make_junk_text(rng) for index in range(60)
    ]
    targets = np.array([index % 2 ^ (index % 11 == 0) for index in range(60)])
    labels_df = spark.createDataFrame(list(enumerate(targets.tolist())), LABEL_SCHEMA)
    model = fit_quality_model(documents(spark, texts), labels_df, n_features=32)
    features = model.features(compute_text_statistics(binary(texts)))

    def fit_predict_ridge(train_rows):
        augmented = np.vstack([features[train_rows], np.sqrt(0.1) * np.eye(32)])
        weights = np.linalg.lstsq(
            augmented, np.append(targets[train_rows] - targets.mean(), np.zeros(32))
        )[0]
        return targets.mean() + features @ weights

    bins = np.round(
        [fit_predict_ridge(np.arange(60) != row)[row] / 0.002 for row in range(60)]
    )
    knots = np.unique(bins)

    def compute_isotonic_value(knot):
        lows = knots[knots <= knot]
        highs = knots[knots >= knot]
        return max(
            min(targets[(bins >= a) & (bins <= b)].mean() for b in highs) for a in lows
        )

    expected = np.interp(
        fit_predict_ridge(slice(None)),
        knots * 0.002,
        list(map(compute_isotonic_value, knots)),
    )
    scored = index_by_key(
        score_quality(documents(spark, texts), replace(model, envelope=None)), "doc_id"
    )
    assert [scored[row].score for row in range(60)] == pytest.approx(
        list(expected), abs=1e-6
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1)], 1.0), ([(0, 0), (1, 0)], 0.0)]
)
def test_insufficient_labels_yield_constant_score(spark, labels, score):
    docs_df = documents(spark, ["some words", None, "more"])
    model = fit_quality_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in score_quality(docs_df, model).collect()] == [score] * 3
