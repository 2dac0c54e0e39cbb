import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from tests.helpers import to_multiset, index_by_key, read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_texts,
    documents,
    make_junk_text,
    make_prose,
    make_unseen_junk_texts,
)
from wardbook.llm import crf, notices, queries
from wardbook.llm.quality_rules import (
    PRIOR_MODEL,
    apply_quality_rules,
    filter_by_quality_rules,
    fit_weakly_supervised_line_model,
)
from wardbook.llm.statements import BASE_RULES_SQL


def score_all_labellings(model, features):
    scores = features @ model.weights
    return {
        path: scores @ path
        + sum(model.transitions[transition] for transition in zip(path, path[1:]))
        for path in itertools.product([0, 1], repeat=len(features))
    }


@pytest.mark.parametrize("length", [1, 2, 5, 9])
def test_viterbi_and_partition_function_match_brute_force(length):
    rng = np.random.default_rng(length)
    offsets = np.array([0, length])
    for _ in range(10):
        model = crf.LinearChainCRF(rng.standard_normal(3), rng.standard_normal((2, 2)))
        features, labels = rng.standard_normal((length, 3)), rng.integers(-1, 2, length)
        scores = score_all_labellings(model, features)
        assert tuple(crf.viterbi(model, features, offsets)) == max(
            scores, key=scores.get
        )
        consistent_scores = [
            s for path, s in scores.items() if ((labels == path) | (labels < 0)).all()
        ]
        log_z, _ = crf.log_partition(model, features, offsets, labels)
        assert log_z == pytest.approx(np.logaddexp.reduce(consistent_scores))


def test_crf_fit_recovers_true_parameters_from_partial_labels():
    rng = np.random.default_rng(0)
    true_model = crf.LinearChainCRF(
        np.array([2.0, -1.0]), np.array([[0.7, -0.7], [-0.7, 0.7]])
    )
    features = rng.standard_normal((1500, 4, 2))
    labels = []
    for sequence in features:
        scores = score_all_labellings(true_model, sequence)
        labels += max(scores, key=lambda path: scores[path] + rng.gumbel())
    labels = np.where(rng.random(len(labels)) < 0.3, crf.UNKNOWN_LABEL, labels)
    zero_prior = crf.LinearChainCRF(np.zeros(2), np.zeros((2, 2)))
    fitted = crf.fit(features.reshape(-1, 2), np.arange(1501) * 4, labels, zero_prior)
    assert fitted.weights == pytest.approx(true_model.weights, abs=0.2)
    assert fitted.transitions == pytest.approx(true_model.transitions, abs=0.2)


def test_metrics_match_reference_sql(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", " \n", "c\r\n"], k=n))
        for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(500),
        *repetitive_texts,
        make_prose(rng, 3000),
        make_junk_text(rng),
    ]
    docs_df = documents(spark, texts, n_words="clash")
    expected = (
        duckdb.connect().register("documents", docs_df.toArrow()).sql(BASE_RULES_SQL)
    )
    actual_df = apply_quality_rules(docs_df, PRIOR_MODEL).select(*expected.columns)
    assert to_multiset(actual_df) == Counter(expected.fetchall())


def test_metrics_match_hand_computed_example(spark):
    docs_df = documents(spark, ["a b é#\n\na b é#\n \n \nz a b"])
    (row,) = apply_quality_rules(docs_df, PRIOR_MODEL).collect()
    assert row[2:9] == (9, 11, 2, 1, 6, True, False)


def test_weakly_supervised_model_detects_boilerplate(spark):
    rng = random.Random(3)
    pages = [
        f"Home | News | Login\n\n{make_prose(rng)}\nTerms of use 2021"
        for _ in range(60)
    ]
    clean_texts = [make_prose(rng) for _ in range(60)]
    junk_texts = [make_junk_text(rng) for _ in range(10)]
    texts = [*pages, *clean_texts, *[clean_texts[0]] * 60, *junk_texts, None]
    docs_df = documents(
        spark, texts, [*range(len(texts) - 1), None], kept="mine", line="mine"
    )
    model = fit_weakly_supervised_line_model(docs_df)
    assert not np.allclose(model.weights, PRIOR_MODEL.weights)

    results = index_by_key(apply_quality_rules(docs_df, model), "doc_id")
    assert all(results[doc_id].boilerplate_lines == [0, 6] for doc_id in range(60))
    assert all(results[doc_id].content_share == 1 for doc_id in range(60, 180))
    assert not any(results[doc_id].base_failed for doc_id in range(190))
    assert to_multiset(filter_by_quality_rules(docs_df, model)) == to_multiset(
        docs_df.filter("doc_id < 180")
    )


@pytest.mark.parametrize("most_broadcast", [notices.MAX_BROADCAST_NOTICES, 0])
def test_long_notice_is_boilerplate_but_near_duplicates_are_not(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(notices, "MAX_BROADCAST_NOTICES", most_broadcast)
    rng = random.Random(5)
    notice = make_prose(rng, 3).replace("\n", " é ")
    original = make_prose(rng, 8)
    pages = [f"{make_prose(rng, 3)}\n{notice}\n{make_prose(rng, 5)}" for _ in range(30)]
    near_duplicates = [f"{original}\n{make_prose(rng, 1)}" for _ in range(30)]
    texts = [
        *pages,
        *near_duplicates,
        f"{notice}\nHardly anything else.",
        *make_unseen_junk_texts(),
    ]
    docs_df = documents(spark, texts, notices="mine", digest="mine")
    notices_df = notices.find_boilerplate_lines(docs_df)
    assert len(notice) > 400 and notices_df.count() == 1

    results = index_by_key(
        apply_quality_rules(
            docs_df, fit_weakly_supervised_line_model(docs_df, notices_df), notices_df
        ),
        "doc_id",
    )
    assert [results[doc_id].boilerplate_lines for doc_id in range(60)] == [[3]] * 30 + [
        []
    ] * 30
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(range(60))
    for row in results.values():
        line_lengths = [
            len("".join(line.split())) for line in (row.text or "").split("\n")
        ]
        boilerplate_chars = sum(line_lengths[line] for line in row.boilerplate_lines)
        assert row.kept == (
            not row.base_failed and 2 * boilerplate_chars <= sum(line_lengths)
        )


def test_filter_decisions_agree_with_unseen_quality_labels(spark, sample_dir):
    results = index_by_key(queries.quality_rule_verdicts(spark, sample_dir), "doc_id")
    labelled = [
        (results[row["doc_id"]], row["quality"])
        for row in read_rows(sample_dir, "labels")
    ]
    assert (
        np.mean([row.kept == label for row, label in labelled if not row.base_failed])
        > 0.97
    )


def test_empty_input_returns_prior_model_and_no_rows(spark):
    assert fit_weakly_supervised_line_model(documents(spark, [])) is PRIOR_MODEL
    assert apply_quality_rules(documents(spark, []), PRIOR_MODEL).collect() == []
