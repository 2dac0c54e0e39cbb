"""Test every column of the named queries against pure-Python references on synthetic edge cases."""

import hashlib
import itertools
import random
import re
import struct
import zlib
from collections import Counter

import pytest

from tests.helpers import to_multiset
from tests.llm.corpus import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    WORD_FILE,
    make_edge_case_texts,
    documents,
    load_reference_tokenizer,
    encode_with_reference,
    needs_tokenizers,
    make_prose,
)
from wardbook.llm import queries

pytestmark = needs_tokenizers

LONG = make_prose(random.Random(1), 120)
SHORT = make_prose(random.Random(2), 6)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *make_edge_case_texts(40),
    LONG,
    SHORT,
    SHORT,
    f"{SHORT} Added.",
    f"é{LONG[50:400]}é",
]
IDS = range(-20, 3 * len(TEXTS) - 20, 3)


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS, IDS, start="clash").write.parquet(
        f"{path}/documents.parquet"
    )
    return str(path)


def test_token_file_index(spark, folder):
    tokens = [[*ids, 2] for ids in encode_with_reference(BYTE_FILE, TEXTS)]
    starts = itertools.accumulate(map(len, tokens), initial=0)
    expected = zip(IDS, starts, map(len, tokens), map(crc32, tokens))
    assert to_multiset(queries.token_file_index(spark, folder)) == Counter(expected)


def test_document_token_counts(spark, folder):
    assert to_multiset(queries.document_token_counts(spark, folder)) == Counter(
        (doc_id, len((text or "").encode()), len(ids), len(ids) > 512)
        for doc_id, text, ids in zip(
            IDS, TEXTS, encode_with_reference(BYTE_FILE, TEXTS)
        )
    )


def test_packing_layout(spark, folder):
    chunks = sorted(
        queries.packing_layout(spark, folder).collect(), key=lambda row: row[5:]
    )
    assert Counter(row[:5] for row in chunks) == Counter(
        (
            doc_id,
            start // 4096,
            start,
            len(chunk_tokens := [*ids, 1][start : start + 4096]),
            crc32(chunk_tokens),
        )
        for doc_id, ids in zip(IDS, encode_with_reference(WORD_FILE, TEXTS))
        for start in range(0, len(ids) + 1, 4096)
    )
    sequence_lengths = Counter()
    for chunk in chunks:
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) == 4096


def test_bpe_round_trip(spark, folder):
    encoded = encode_with_reference(WORD_FILE, TEXTS)
    decoded = load_reference_tokenizer(WORD_FILE).decode_batch(
        encoded, skip_special_tokens=False
    )
    assert to_multiset(queries.bpe_round_trip(spark, folder)) == Counter(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids)).encode()),
            sha256(text.encode()),
        )
        for doc_id, ids, text in zip(IDS, encoded, decoded)
    )


def test_repeated_passage_removal(spark, folder):
    texts = [(text or "").encode() for text in TEXTS]
    window_counts = Counter(
        text[i : i + 200] for text in texts for i in range(len(text) - 199)
    )

    def build_expected_row(doc_id, text):
        removed_mask = bytearray(len(text))
        for i in range(len(text) - 199):
            if window_counts[text[i : i + 200]] > 1:
                removed_mask[i : i + 200] = b"\1" * 200
        remaining = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        return (
            doc_id,
            len(text),
            sum(removed_mask),
            len(re.findall(b"\1+", removed_mask)),
            sha256(remaining),
        )

    assert to_multiset(queries.repeated_passage_removal(spark, folder)) == Counter(
        map(build_expected_row, IDS, texts)
    )


def test_near_duplicate_documents(spark, folder):
    *_, long_id, short_id, duplicate_id, near_duplicate_id, excerpt_id = IDS
    canonical_ids = {
        long_id: long_id,
        short_id: short_id,
        duplicate_id: short_id,
        near_duplicate_id: short_id,
        excerpt_id: excerpt_id,
    }
    actual = to_multiset(queries.near_duplicate_documents(spark, folder))
    assert sorted(doc_id for doc_id, *_ in actual.elements()) == list(IDS)
    expected = {
        (doc_id, canonical_id, doc_id == canonical_id)
        for doc_id, canonical_id in canonical_ids.items()
    }
    assert expected <= {row[:3] for row in actual}
    similarities = {doc_id: similarity for doc_id, *_, similarity in actual}
    assert (
        0.8
        <= similarities[near_duplicate_id]
        < similarities[duplicate_id]
        == similarities[excerpt_id]
        == 1
    )
