import random
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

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
from wardbook.llm import word_bpe
from wardbook.llm.word_bpe import decode, encode

pytestmark = needs_tokenizers


@pytest.mark.parametrize("path", [WORD_FILE, BYTE_FILE])
def test_encode_and_decode_match_reference_tokenizer(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(3000),
        make_prose(random.Random(1), 1000),
        "same",
        "same",
        "x",
    ]
    doc_ids = [*range(len(texts) - 3), -1, -1, None]
    encoded_df = encode(
        documents(spark, texts, doc_ids, words="clash", block="clash"), path
    )
    rows = decode(encoded_df.withColumn("tokens", F.col("ids")), path).collect()

    tokenizer = load_reference_tokenizer(path)
    expected = [
        (doc_id, tuple(tokens), tokenizer.decode(tokens, skip_special_tokens=False))
        for doc_id, tokens in zip(doc_ids, encode_with_reference(path, texts))
    ]
    assert Counter((r.doc_id, tuple(r.tokens), r.decoded) for r in rows) == Counter(
        expected
    )


def test_decode_skips_unknown_ids_and_preserves_other_columns(spark):
    rows = [
        ("a", 1, None),
        ("b", 2, []),
        ("c", 3, [0, 999_999, None, 1]),
        (None, None, [2]),
    ]
    encoded_df = spark.createDataFrame(rows, "piece string, `a.b` int, ids array<int>")
    assert to_multiset(decode(encoded_df, WORD_FILE)) == Counter(
        [("a", 1, ""), ("b", 2, ""), ("c", 3, '! "'), (None, None, "#")]
    )


def test_decode_parallelism_scales_with_block_count(spark):
    rng = random.Random(2)
    docs_df = documents(spark, [make_prose(rng, 1) for _ in range(400)], partitions=20)
    partition_counts_df = (
        decode(encode(docs_df, WORD_FILE), WORD_FILE)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == 400 and len(sizes) > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_each_task_decodes_at_most_one_block(spark):
    docs_df = spark.range(60, numPartitions=12).selectExpr(
        "id AS doc_id", "'some words' AS text"
    )
    decoded_df = decode(encode(docs_df, WORD_FILE), WORD_FILE)
    sizes = to_multiset(decoded_df.select(F.spark_partition_id()))
    assert list(sizes.values()) == [5] * 12


def test_multi_chunk_block_matches_reference_token_ids(spark):
    rng = random.Random(3)
    text_exceeding_chunk_size = "internationally " * 140_000
    texts = [
        make_prose(rng),
        None,
        text_exceeding_chunk_size,
        "",
        make_prose(rng),
        *make_edge_case_texts(50),
    ]
    docs_df = documents(spark, texts, partitions=1).sortWithinPartitions("doc_id")
    rows = sorted(encode(docs_df, WORD_FILE).collect())
    assert [row.ids for row in rows] == encode_with_reference(WORD_FILE, texts)


def test_block_conversion_does_not_materialize_all_word_positions(monkeypatch):
    monkeypatch.setattr(
        TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    # Each word is a number that maps to the token ID of the same value.
    token_ids, n_docs = np.arange(1000), 8000
    text = b"\xff".join(b"%03d" % token_id for token_id in token_ids)
    docs_batch = pa.record_batch(
        {"doc_id": np.arange(n_docs), "words": [text] * n_docs}
    )

    tracemalloc.start()
    try:
        (block,) = word_bpe._to_blocks(iter([docs_batch]))
        token_ids_by_slot = np.array([int(word) for word in block["words"][0].as_py()])
        for name, values in {
            "ids": token_ids_by_slot,
            "n_ids": np.ones_like(token_ids_by_slot),
        }.items():
            block = block.append_column(name, pa.array([word_bpe._compress(values)]))
        doc_ids = []
        for batch in word_bpe._from_blocks(iter([block])):
            assert all(np.array_equal(row.values, token_ids) for row in batch["ids"])
            doc_ids += batch["doc_id"].to_pylist()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert doc_ids == list(range(n_docs))
    assert peak_bytes < 4 * n_docs * len(token_ids)


def test_empty_input_returns_no_rows(spark):
    assert decode(encode(documents(spark, []), WORD_FILE), WORD_FILE).collect() == []
