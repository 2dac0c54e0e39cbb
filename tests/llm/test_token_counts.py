import random

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    WORD_FILE,
    make_edge_case_texts,
    binary,
    documents,
    load_reference_tokenizer,
    encode_with_reference,
    needs_tokenizers,
    make_prose,
)
from wardbook.llm.token_counts import count_tokens_per_text, count_tokens
from wardbook.llm.tokenizer import read_definition
from wardbook.llm.transducers import CountingTransducer

pytestmark = needs_tokenizers


@pytest.fixture(scope="module")
def transducer():
    return CountingTransducer(read_definition(BYTE_FILE))


def assert_token_counts_match(transducer, texts):
    expected = [len(ids) for ids in encode_with_reference(BYTE_FILE, texts)]
    assert count_tokens_per_text(transducer, binary(texts)).tolist() == expected


def test_contractions_whitespace_and_special_tokens_match_reference(transducer):
    assert_token_counts_match(transducer, make_edge_case_texts(5000) + EDGE_CASE_TEXTS)


def test_bpe_merges_match_reference_across_vocabulary(transducer):
    rng = random.Random(2)
    tokenizer = load_reference_tokenizer(BYTE_FILE)
    texts = [tokenizer.decode(rng.choices(range(50256), k=8)) for _ in range(2000)]
    assert_token_counts_match(
        transducer, texts + [text.replace(" ", "") for text in texts]
    )


def test_character_classes_match_reference_across_unicode_planes(transducer):
    code_points = [
        code_point
        for code_point in range(0, 0x32000, 61)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert_token_counts_match(
        transducer, [f"a{chr(p)}'s 1{chr(p)}  {chr(p)}!" for p in code_points]
    )


@pytest.mark.parametrize("run", ["a", "abc", "-", "\n", "0", "é", "= "])
def test_runs_with_long_range_state_dependency_match_reference(transducer, run):
    assert_token_counts_match(
        transducer, [prefix + run * 150_000 for prefix in ("", "x")]
    )


def test_counts_are_correct_after_mid_text_state_table_reset(transducer, monkeypatch):
    monkeypatch.setattr("wardbook.llm.token_counts.MAX_STATES", 50)
    monkeypatch.setattr("wardbook.llm.token_counts.CHUNKS_PER_SCAN", 7)
    assert_token_counts_match(
        transducer, [make_prose(random.Random(1), 40), *make_edge_case_texts(50)]
    )
    assert len(transducer) < 1000


def test_counts_every_row_and_preserves_other_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "é<|endoftext|>", "é<|endoftext|>"]
    docs_df = documents(
        spark, texts, [None] * len(texts), n_tokens="clash", source="web"
    )
    counts_df = count_tokens(docs_df, BYTE_FILE).select(
        "text", "source", "n_bytes", "n_tokens"
    )
    expected = [
        {
            "text": text,
            "source": "web",
            "n_bytes": len((text or "").encode()),
            "n_tokens": len(ids),
        }
        for text, ids in zip(texts, encode_with_reference(BYTE_FILE, texts))
    ]
    assert to_multiset(counts_df) == to_multiset(expected, counts_df.columns)
    assert count_tokens(documents(spark, []), BYTE_FILE).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["text"]), WORD_FILE)
