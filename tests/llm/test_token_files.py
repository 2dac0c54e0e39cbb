import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    BYTE_FILE,
    EDGE_CASE_TEXTS,
    make_edge_case_texts,
    documents,
    encode_with_reference,
    needs_tokenizers,
    make_prose,
)
from wardbook.llm import ragged, stream_vbyte
from wardbook.llm.token_files import read_token_files, write_token_files

pytestmark = needs_tokenizers


def test_stream_vbyte_encoding_matches_published_format():
    control, data = stream_vbyte.encode(
        np.array([1, 256, 65536, 2**24, 7]), np.array([0, 5])
    )
    assert control.to_pylist() == [bytes([0b11100100, 0])]
    assert data.to_pylist() == [bytes([1, 0, 1, 0, 0, 1, 0, 0, 0, 1, 7, 0, 0, 0])]


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 2**32 - 1))))
def test_stream_vbyte_round_trip(rows):
    values = np.array([value for row in rows for value in row], np.uint32)
    lengths = np.array([len(row) for row in rows], np.int64)
    control, data = stream_vbyte.encode(values, ragged.lengths_to_offsets(lengths))
    assert stream_vbyte.decode(control, data, lengths).tolist() == values.tolist()


def test_writes_all_documents_in_order_and_ranks_token_ids_by_frequency(
    spark, tmp_path
):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        *make_edge_case_texts(200),
        make_prose(rng, 2000),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*rng.sample(range(-500, 500), len(texts) - 3), 900, 900, None]
    docs_df = documents(spark, texts, doc_ids, shard="clash", offset="clash")
    write_token_files(docs_df, str(tmp_path), BYTE_FILE, end_id=2, shard_tokens=30_000)

    tokens = [[*token_ids, 2] for token_ids in encode_with_reference(BYTE_FILE, texts)]
    expected = sorted(
        zip(doc_ids, tokens), key=lambda row: (row[0] is not None, row[0])
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]

    files = sorted((tmp_path / "tokens").glob("part-*"))
    written_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 2 and written_doc_ids == [doc_id for doc_id, _ in expected]
    token_counts = Counter(token for token_ids in tokens for token in token_ids)
    ranked_tokens = (
        pq.read_table(tmp_path / "ranks").sort_by("rank")["token_id"].to_pylist()
    )
    assert ranked_tokens == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )


def test_empty_corpus_round_trips_and_overwrite_is_rejected(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), BYTE_FILE, end_id=2)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, ["new"]), str(tmp_path), BYTE_FILE, end_id=2)
