import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.helpers import index_by_key
from tests.llm.corpus import (
    WORD_FILE,
    documents,
    make_junk_text,
    encode_with_reference,
    needs_tokenizers,
    make_prose,
    make_unseen_junk_texts,
)

pytestmark = needs_tokenizers

DOCUMENT_STAGES = dict(corpus_pipeline.STAGES[:-1])
EXPECTED_IDS_BY_STAGE = {
    "quality_classifier": [5, 6, 6, 9],
    "quality_rules": [5, 6, 6, 9],
    "minhash_near_dedup": [5, 6, 8, 9],
    "suffix_array_dedup": [5, 6, 6, None, 8, 9],
}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    texts_by_id = {doc_id: make_prose(rng, rng.randint(5, 9)) for doc_id in range(120)}
    texts_by_id |= {doc_id: make_junk_text(rng) for doc_id in range(120, 170)}
    texts_by_id |= dict(enumerate(make_unseen_junk_texts(), 300))
    return texts_by_id | {
        200: texts_by_id[0],
        201: texts_by_id[1] + " Added.",
        202: texts_by_id[2].split(".")[0] + ".",
        203: None,
        204: f"{make_prose(rng, 8)}~{texts_by_id[3][-300:]}",
    }


@pytest.fixture(scope="module")
def corpus_dir(spark, texts, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    docs_df = documents(
        spark, list(texts.values()), list(texts), lang="xx", source="web", n_chars=0
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.range(170).selectExpr("id AS doc_id", "int(id < 120) AS quality")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(
    spark, texts, corpus_dir
):
    expected = {doc_id: texts[doc_id] for doc_id in range(120)}
    expected |= {doc_id: texts[doc_id][:-300] for doc_id in (3, 204)}
    checksums = {
        doc_id: zlib.crc32(np.array([*ids, 1], "<u4").tobytes())
        for doc_id, ids in zip(
            expected, encode_with_reference(WORD_FILE, expected.values())
        )
    }
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("wardbook-*/"))
    chunks = index_by_key(corpus_pipeline.run(spark, corpus_dir), "doc_id")
    assert len(set(checkpoint_dir.glob("wardbook-*/")) - existing_dirs) == 1
    assert {doc_id: chunk.ids_crc32 for doc_id, chunk in chunks.items()} == checksums


@pytest.mark.parametrize("name", DOCUMENT_STAGES)
def test_stage_preserves_input_schema_on_edge_case_rows(spark, texts, corpus_dir, name):
    conflicting_cols = dict.fromkeys(
        ["score", "kept", "spans", "row", "key", "document", "a.b"], "mine"
    )
    edge_cases = [
        texts[5],
        texts[6],
        texts[6],
        None,
        "",
        make_prose(random.Random(1), 1500),
    ]
    docs_df = documents(
        spark,
        edge_cases,
        [5, 6, 6, None, 8, 9],
        n_chars=len(texts[5]),
        **conflicting_cols,
    )
    result_df = DOCUMENT_STAGES[name](spark, docs_df, corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert docs_df.filter("doc_id = 5").first() in rows
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_IDS_BY_STAGE[name])
    # The two rows are exact duplicates, so removing repeated passages empties both texts.
    assert {bool(row.text) for row in rows if row.doc_id == 6} == {
        name != "suffix_array_dedup"
    }


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame([], "doc_id long, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
