"""Test collocation mining against brute-force phrase counts. All texts are synthetic."""

import random
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df
from wardbook.llm.collocations import (
    BLOCK_WORDS,
    find_frequent_phrases,
    rank_collocations,
)
from wardbook.llm.queries import phrase_collocations
from wardbook.llm.statements import COLLOCATIONS_SQL

PHRASE_SCHEMA = "lang phrase n_words:int count:bigint"


def make_corpus_rows(seed, n_texts=120):
    rng = random.Random(seed)
    fragments = (
        "a|B|b|É|é|c\xa0d|😀|\uffff|\x00|New York|new york CITY|ad hoc|x x x x".split(
            "|"
        )
    )
    separators = [" "] * 14 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\v",
        "\f",
        "\r",
    ]

    def make_text(length):
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(length)
        ).rstrip()

    langs = rng.choices(["en", "en", "und", None, ""], k=n_texts)
    rows = [(lang, make_text(rng.randrange(60))) for lang in langs]
    edge_cases = [
        ("en", None),
        ("en", ""),
        ("blank", " .\n"),
        ("few", "just three words"),
    ]
    return rows + rows[:5] + edge_cases + [("long", "on and " * 300 + "z" * 50_000)]


def brute_force_phrase_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang, words[start:end]] += 1
    return counts


def brute_force_ranking(counts, min_count=10, per_language=2000):
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    subsumed = {
        (lang, words[i:j])
        for (lang, words), parent_count in candidates.items()
        for i in range(len(words))
        for j in range(i + 2, len(words) + 1)
        if j - i < len(words) and 100 * parent_count >= 50 * counts[lang, words[i:j]]
    }
    scored = []
    for lang, words in candidates.keys() - subsumed:
        count = counts[lang, words]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, *split_counts = min(
            (10**6 * count * count // (x * y), k, x, y) for k, x, y in splits
        )
        scored.append(
            (lang, " ".join(words), count, *split_counts, counts[lang, ()], score)
        )
    ranks, ranking = Counter(), Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[-1], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        if ranks[lang] <= per_language:
            ranking[lang, ranks[lang], *rest] += 1
    return ranking


def test_spark_query_and_sql_match_brute_force(spark, tmp_path):
    rows = make_corpus_rows(1, 400)
    docs = create_df(spark, "lang text", rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    expected = brute_force_ranking(brute_force_phrase_counts(rows, 3))
    assert len(expected) > 100 and any(row[2].count(" ") == 2 for row in expected)

    result = phrase_collocations(spark, str(tmp_path))
    assert result.columns == "lang rank phrase a l r n score".split()
    assert {dtype for _, dtype in result.dtypes} == {"string", "bigint"}
    assert to_multiset(result) == expected
    sql_result = (
        duckdb.connect().register("documents", docs.toArrow()).sql(COLLOCATIONS_SQL)
    )
    assert Counter(sql_result.fetchall()) == expected


@pytest.mark.parametrize(("block_words", "max_words"), [(500, 4), (BLOCK_WORDS, 2)])
def test_block_boundaries_do_not_affect_results(spark, block_words, max_words):
    rows = make_corpus_rows(2)
    conflicting_columns = dict.fromkeys(
        ["block", "count", "phrase", "id"], F.lit("unrelated")
    )
    docs = (
        create_df(spark, "lang text", rows)
        .withColumns(conflicting_columns)
        .repartition(2)
    )
    phrases = find_frequent_phrases(docs, 3, max_words, block_words)
    counts = brute_force_phrase_counts(rows, max_words)
    assert to_multiset(phrases) == Counter(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in counts.items()
        if count >= 3
    )
    assert to_multiset(rank_collocations(phrases, 25)) == brute_force_ranking(
        counts, 3, 25
    )


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    big = 3 * 10**15
    counts = {"": 4 * big, "a": big, "b": big + 1, "a b": big}
    counts |= {"x": 50, "y": 100, "z": 75, "x y": 20, "y z": 30, "x y z": 10}
    rows = [
        ("en", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    assert sorted(
        to_multiset(
            rank_collocations(create_df(spark, PHRASE_SCHEMA, rows)).drop("lang", "n")
        )
    ) == [
        (1, "a b", big, big, big + 1, 999_999),
        (2, "y z", 30, 100, 75, 120_000),
        (3, "x y z", 10, 50, 30, 66_666),
    ]


@pytest.mark.parametrize("rows", [[], [("en", "nothing comes twice")]])
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        rank_collocations(
            find_frequent_phrases(create_df(spark, "lang text", rows))
        ).collect()
        == []
    )
