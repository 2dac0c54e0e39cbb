"""Named queries over the ``documents``, ``labels`` and ``embeddings`` tables in a data directory.

Each query applies one operator to a whole table and reports sizes and checksums instead of large
outputs, so that two runs or two implementations can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import (
    collocations,
    embedding_dedup,
    minhash,
    packing,
    personal_data,
    prefix_trie,
    quality_classifier,
    quality_rules,
    suffix_dedup,
    token_counts,
    token_files,
    word_bpe,
)
from wardbook.llm.notices import find_boilerplate_lines
from wardbook.llm.tokenizer import ID_TYPE, tokenizer_path
from wardbook.workspace import new_work_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1

QUALITY_THRESHOLD = 0.3
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality_classifier.QualityModel:
    """Train a quality model on the labelled documents, excluding the holdout split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return quality_classifier.fit_quality_model(
        read_table(spark, data_dir, "documents"), labels
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece's position and token id checksum."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    sequences = packing.pack_documents(
        docs, tokenizer_file, WORD_END_ID, SEQUENCE_TOKENS
    )
    bytes_per_id = ID_TYPE.itemsize
    ids = F.substring(
        "ids", F.col("offset") * bytes_per_id + 1, F.col("length") * bytes_per_id
    )
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    checksum = F.crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def build_trie_nodes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the nodes of the conversation prefix trie, counting each code point as one token."""
    trie = prefix_trie.build_prefix_trie(turns, conversations)
    nodes = prefix_trie.nodes_with_ending_digests(trie)
    return nodes.withColumnRenamed("saved_chars", "saved_tokens")


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files and return each stored document's offset, token count and checksum."""
    path = output_dir or new_work_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    token_files.write_token_files(docs, path, tokenizer_file, BYTE_END_ID)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return minhash.find_near_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality_classifier.score_quality(
        docs, train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, boilerplate lines and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    known_boilerplate = find_boilerplate_lines(docs)
    model = quality_rules.fit_weakly_supervised_line_model(docs, known_boilerplate)
    return quality_rules.apply_quality_rules(docs, model, known_boilerplate).drop(
        "text"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    docs = read_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, cluster, and whether it is the representative."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = word_bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_file)
    serialized_ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(serialized_ids, 256),
    }
    decoded = word_bpe.decode(encoded.withColumns(summary_cols), tokenizer_file)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bytes removed as repeated passages per document, and a digest of what remains."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return suffix_dedup.remove_repeated_passages(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association strength."""
    phrases = collocations.find_frequent_phrases(
        read_table(spark, data_dir, "documents")
    )
    return collocations.rank_collocations(phrases)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans. Per-kind counts and the digest exclude obfuscated spans."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return F.size(
            F.filter(unobfuscated_spans, lambda span: span.kind == kind)
        ).cast("long")

    unobfuscated_spans = F.filter("spans", lambda span: ~span.disguised)
    return personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in personal_data.PII_KINDS),
        F.sha2(serialize_spans(unobfuscated_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(unobfuscated_spans))
        .cast("long")
        .alias("n_disguised"),
    )
