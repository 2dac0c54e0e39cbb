import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_prose
from wardbook.llm.suffix_arrays import compute_lcp, build_suffix_array
from wardbook.llm.suffix_dedup import remove_repeated_passages

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"ab" * 20, b"\xff", b"\0" * 30])
).map(b"".join)


@settings(deadline=None, database=None)
@given(st.binary(max_size=300) | REPETITIVE_BYTES)
def test_suffix_array_and_lcp_match_brute_force(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    assert suffix_array.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [
        len(os.path.commonprefix([text[a : a + 20], text[b:]]))
        for a, b in adjacent_pairs
    ]
    for stride in (1, 50):
        actual_lcp = compute_lcp(
            np.frombuffer(text, np.uint8),
            suffix_array,
            np.sort(suffix_array)[::stride],
            20,
        )
        assert actual_lcp.tolist() == expected_lcp[::stride]


def test_suffix_array_handles_text_too_long_for_packed_keys():
    text = np.random.default_rng(0).integers(2, size=1 << 21, dtype=np.uint8)
    suffix_array = build_suffix_array(text)
    text_bytes = text.tobytes()
    prefixes = [
        text_bytes[start : start + 80] for start in suffix_array[:50_000].tolist()
    ]
    assert prefixes == sorted(prefixes) and np.bincount(suffix_array).max() == 1


def brute_force_dedup(texts, length):
    """Yield the byte length, removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for text in texts:
        removed_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removed_mask))
        yield len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )


def assert_matches_brute_force(docs_df, ids, texts, length, shard_bytes):
    rows = remove_repeated_passages(docs_df, length, shard_bytes).collect()
    actual = [
        (r.doc_id, (r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))) for r in rows
    ]
    assert Counter(actual) == Counter(zip(ids, brute_force_dedup(texts, length)))
    return rows


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 20])
def test_removes_repeated_passages_within_and_across_shards(spark, shard_bytes):
    rng = random.Random(4)
    common = make_prose(rng, 2)
    rare = make_prose(rng, 6)
    long_text = make_prose(rng, 150)
    texts = [
        make_prose(rng, 1) + common[rng.randrange(40) :] + make_prose(rng, 1)
        for _ in range(150)
    ]
    texts += (
        [make_prose(rng) for _ in range(30)] + [make_prose(rng)] * 40 + EDGE_CASE_TEXTS
    )
    texts += [
        long_text,
        f"<{long_text[9000:9200]}>",
        f"<{long_text[15000:15199]}>",
        f"{rare}-{rare[100:400]}",
    ]
    texts += [
        long_text[20000:20100],
        long_text[20100:20200],
        "é" + long_text[:250],
        "ĩ" + long_text[:250],
    ]
    ids = [*range(len(texts)), 7, None, -1, -1]
    texts += [make_prose(rng), make_prose(rng), *[make_prose(rng)] * 2]

    docs_df = documents(spark, texts, ids, row="mine", marks="mine", spans="clash")
    rows = assert_matches_brute_force(docs_df, ids, texts, 200, shard_bytes)
    assert all(row.row == row.marks == "mine" for row in rows)
    assert all(row.text == bytes(row.kept).decode(errors="ignore") for row in rows)
    assert b"\xc3" in [bytes(row.kept) for row in rows]


def test_short_windows_over_binary_alphabet_match_brute_force(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab", k=rng.randrange(150))) for _ in range(150)]
    assert_matches_brute_force(documents(spark, texts), range(150), texts, 18, 300)


@pytest.mark.parametrize(
    "texts", [[], [None, "short", "short", make_prose(random.Random(1))]]
)
def test_corpus_without_repeated_passages_is_unchanged(spark, texts):
    assert_matches_brute_force(
        documents(spark, texts), range(len(texts)), texts, 200, 1 << 20
    )
