"""Pipeline that turns raw documents into packed training sequences.

Every stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, regardless of name. Null and empty texts fail the quality
rules as too short; the later stages, if run on their own, treat them as empty strings. Texts are
never truncated, duplicate rows are removed, and an empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    jobs,
    minhash,
    quality_classifier,
    quality_rules,
    queries,
    suffix_dedup,
)
from wardbook.llm.notices import find_boilerplate_lines
from wardbook.workspace import scratch_folder, temporary_tables


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.train_quality_model(spark, sf_dir)
    return quality_classifier.filter_by_quality_score(
        docs, model, queries.QUALITY_THRESHOLD
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate."""
    boilerplate = find_boilerplate_lines(docs)
    return quality_rules.filter_by_quality_rules(
        docs,
        quality_rules.fit_weakly_supervised_line_model(docs, boilerplate),
        boilerplate,
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return minhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur more than once and recompute ``n_chars``.

    No documents are dropped. A document whose entire text is removed is kept with empty text, and
    is packed as just its end-of-document token.
    """
    nested_df = suffix_dedup.remove_repeated_passages(jobs.nest_document(docs))
    deduped_df = jobs.unnest_document(nested_df)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into training sequences and return the position of each piece."""
    return queries.build_packed_pieces(docs)


STAGES = [
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark, "pipeline") as scratch_dir:
        for stage in upstream_stages:
            with temporary_tables(spark):
                docs = jobs.materialize(stage(spark, docs, sf_dir), scratch_dir)
        return jobs.materialize(final_stage(spark, docs, sf_dir))
