"""Collocation extraction using set-oriented mining (SETM; Houtsma and Swami, 1995).

SETM maintains a relation of *occurrences* ``(piece, position, phrase)``, sorted by piece and
position, where a piece is a span of text between phrase delimiters. For each phrase length it
counts the relation's groups, semi-joins it with the frequent ones, and merge-joins the result with
itself on adjacent positions to generate the next length. A phrase is therefore counted only if its
prefix and suffix are both frequent, which never prunes a frequent phrase.

The relation is persisted in blocks, each with its columns serialized into one value. The merge-join
is local to a block, so individual occurrences are never shuffled or sorted. Counts are
pre-aggregated, which limits a hot key to one entry per block. Spark shuffles the partial counts
into buckets to sum them, then shuffles the frequent phrases back to their blocks; nothing is
broadcast. Phrases are compared by bytes and ids, never by hash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged
from wardbook.operators.crosstab import union_by_name
from wardbook.operators.joins import join_summary
from wardbook.operators.ranking import top_n_per_key
from wardbook.sources.schemas import to_ddl
from wardbook.workspace import get_parallelism, scratch_folder

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000

# Phrases never cross a phrase delimiter. Both delimiters and separators end a word.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

BLOCK_WORDS = 1 << 20
BUCKET_GROUPS = 1 << 19
BUCKETS_PER_TASK = 4

_IS_PHRASE_DELIMITER = bytes(byte in PHRASE_DELIMITERS for byte in range(256))
_IS_WORD_BYTE = bytes(
    byte not in PHRASE_DELIMITERS + WORD_SEPARATORS for byte in range(256)
)
_WORD_END = re.compile(
    b"(?<![%s])[%s]" % ((re.escape(PHRASE_DELIMITERS + WORD_SEPARATORS),) * 2)
)

# Words are keyed by language and bytes. Longer phrases are keyed by the ids of their
# ``head`` (all words but the last) and ``tail`` (all words but the first).
_WORD_KEY = {"word": "binary", "lang": "string"}
_PHRASE_KEY = {"head": "long", "tail": "long"}
_BLOCK_SCHEMA = "occurrences binary, groups binary, n_groups long, n_borrowed long"


def _serialize_table(table: pa.Table) -> pa.Array:
    encodings = dict.fromkeys(
        {"piece", "position"} & set(table.column_names), "DELTA_BINARY_PACKED"
    )
    sink = pa.BufferOutputStream()
    options = {"use_dictionary": False, "write_statistics": False}
    pq.write_table(
        table, sink, compression="zstd", column_encoding=encodings, **options
    )
    return pa.array([sink.getvalue().to_pybytes()], pa.binary())


def _deserialize_table(value: pa.Scalar) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(value.as_buffer())).read(use_threads=False)


def _pack_by_destination(
    table: pa.Table, key_col: str, destinations: np.ndarray
) -> pa.Table:
    """Pack rows into one row of lists per destination, which is far cheaper to shuffle."""
    codes, uniques = pd.factorize(destinations)
    sorted_table = table.take(pc.sort_indices(pa.array(codes)))
    offsets = ragged.lengths_to_offsets(np.bincount(codes))
    list_columns = [
        ragged.lists(ragged.whole(column), offsets) for column in sorted_table.columns
    ]
    return pa.table([uniques, *list_columns], [key_col, *table.column_names])


def _unpack_rows(bundles: pa.Table, *names: str) -> pa.Table:
    return pa.table({name: ragged.whole(bundles[name]).flatten() for name in names})


def _counts(position: np.ndarray, code: np.ndarray, n_overlap: int) -> np.ndarray:
    """Count occurrences per code, leaving those that end in the overlap to the previous block."""
    counted_codes = code[np.searchsorted(position, n_overlap) :]
    return np.bincount(counted_codes, minlength=code.max(initial=-1) + 1)


def _block(
    piece: np.ndarray,
    position: np.ndarray,
    code: np.ndarray,
    groups: pa.Table,
    n_overlap: int,
) -> dict:
    """Serialize a block. Each occurrence stores its last word's position and its group code."""
    occurrences = pa.table(
        {"piece": piece, "position": position, "code": code.astype(np.int32)}
    )
    sizes = {"n_groups": [len(groups)], "n_borrowed": [n_overlap]}
    return {
        "occurrences": _serialize_table(occurrences),
        "groups": _serialize_table(groups),
        **sizes,
    }


def _tokenize_words(
    batches: jobs.Batches, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of lowercased ``word``, ``lang`` and ``opens`` (true at the start of a piece).

    Every text starts with a delimiter, so a batch can be treated as one string and split after any
    word.
    """
    for batch in batches:
        texts, offsets = ragged.unpack(batch["text"])
        start = 0
        while start < len(texts):
            boundary = _WORD_END.search(texts.data, start + chunk_bytes)
            text = (
                texts[start : boundary.start() if boundary else None].tobytes().lower()
            )
            begin, end = ragged.find_true_runs(
                np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
            )
            row_indices = ragged.owners(np.searchsorted(begin, offsets - start))
            is_delimiter = np.frombuffer(text.translate(_IS_PHRASE_DELIMITER), bool)
            word_bytes = np.frombuffer(
                text.translate(None, PHRASE_DELIMITERS + WORD_SEPARATORS), np.uint8
            )
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(row_indices),
                    "word": ragged.pack(
                        word_bytes, ragged.lengths_to_offsets(end - begin)
                    ),
                    "opens": np.logical_or.reduceat(is_delimiter, np.append(0, begin))[
                        :-1
                    ],
                }
            )
            start += len(text)


def _build_word_block(words: pa.RecordBatch, n_overlap: int) -> pa.RecordBatch:
    tokens, langs = (words[name].dictionary_encode() for name in _WORD_KEY)
    pairs = langs.indices.to_numpy().astype(np.int64) << 32 | tokens.indices.to_numpy()
    code, unique_pairs = pd.factorize(pairs, size_hint=len(tokens.dictionary))
    lang_index, word_index = np.divmod(unique_pairs, 1 << 32)
    piece = np.cumsum(words["opens"].to_numpy(zero_copy_only=False), dtype=np.int32)
    position = np.arange(len(words), dtype=np.int32)
    keys = {
        "word": tokens.dictionary.take(word_index),
        "lang": langs.dictionary.take(lang_index),
    }
    groups = pa.table({**keys, "count": _counts(position, code, n_overlap)})
    total_keys = {
        "word": pa.repeat(b"", len(langs.dictionary)),
        "lang": langs.dictionary,
    }
    totals = pa.table(
        {**total_keys, "count": _counts(position, langs.indices.to_numpy(), n_overlap)}
    )
    groups = pa.concat_tables([groups, totals])
    return pa.record_batch(_block(piece, position, code, groups, n_overlap))


def _build_word_blocks(
    block_words: int, overlap: int, batches: jobs.Batches
) -> jobs.Batches:
    """Build the unigram relation. Blocks overlap, so they can split a text or piece anywhere."""
    buffered, n_overlap = [], 0
    for words in _tokenize_words(batches, min(block_words, jobs.CHUNK_BYTES)):
        buffered.append(words)
        if sum(map(len, buffered)) - n_overlap >= block_words:
            merged = pa.concat_batches(buffered)
            buffered = [
                merged.take(np.arange(max(len(merged) - overlap, 0), len(merged)))
            ]
            yield _build_word_block(merged, n_overlap)
            n_overlap = len(buffered[0])
    if sum(map(len, buffered)) > n_overlap:
        yield _build_word_block(pa.concat_batches(buffered), n_overlap)


def _hash_partition_groups(n_buckets: int, batches: jobs.Batches) -> jobs.Batches:
    for batch in batches:
        for block, serialized in zip(batch["block"], batch["groups"], strict=True):
            groups = _deserialize_table(serialized)
            keys = groups.drop_columns("count").to_pandas(use_threads=False)
            hashes = pd.util.hash_pandas_object(
                keys, index=False, categorize=False
            ).to_numpy()
            indexed = groups.append_column(
                "code", pa.array(np.arange(len(groups), dtype=np.int32))
            )
            bucketed = _pack_by_destination(
                indexed, "bucket", (hashes % n_buckets).astype(np.int64)
            )
            yield from bucketed.append_column(
                "block", pa.repeat(block, len(bucketed))
            ).to_batches()


def _count_bucket(key: list[str], min_count: int, bundles: pa.Table) -> pa.Table:
    blocks = bundles["block"].take(
        pc.list_parent_indices(ragged.whole(bundles["code"]))
    )
    groups = _unpack_rows(bundles, *key, "count", "code").append_column("block", blocks)
    totals = groups.group_by(key, use_threads=False).aggregate([("count", "sum")])
    frequent = totals.filter(pc.greater_equal(totals["count_sum"], min_count))
    ids = (bundles["bucket"][0].as_py() << 32) + np.arange(len(frequent))
    frequent = frequent.rename_columns({"count_sum": "count"}).append_column(
        "id", pa.array(ids)
    )

    matched = groups.drop_columns("count").join(
        frequent, key, join_type="inner", use_threads=False
    )
    code_to_id = pa.table({"codes": matched["code"], "ids": matched["id"]})
    id_lookups = _pack_by_destination(code_to_id, "block", matched["block"].to_numpy())
    return pa.concat_tables([frequent, id_lookups], promote_options="default")


def _count_phrases(
    relation: DataFrame, key: dict[str, str], min_count: int, scratch_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return frequent phrases with ``count`` and ``id``, and per-block code-to-id lookups."""
    n_groups = relation.agg(F.sum("n_groups")).first()[0] or 0
    min_buckets = BUCKETS_PER_TASK * get_parallelism(relation.sparkSession)
    partition_groups = partial(
        _hash_partition_groups, max(n_groups // BUCKET_GROUPS, min_buckets)
    )
    fields = key | {"count": "long"}
    arrays_ddl = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in fields.items()
    )
    schema = f"bucket long, {arrays_ddl}, code array<int>, block long"
    bucketed = jobs.map_batches(
        relation.select("block", "groups"), partition_groups, schema
    )

    count_bucket = partial(_count_bucket, list(key), min_count)
    schema = f"{to_ddl(fields)}, id long, block long, codes array<int>, ids array<long>"
    result = jobs.materialize(
        jobs.map_groups(bucketed, ["bucket"], count_bucket, schema), scratch_dir
    )
    return (
        result.select("id", *fields).dropna(),
        result.select("block", "codes", "ids").dropna(),
    )


def _extend_phrases(blocks: pa.Table, answers: pa.Table) -> pa.Table:
    """Filter a block to frequent phrases and join adjacent occurrences into longer candidates."""
    piece, position, code = (
        c.to_numpy() for c in _deserialize_table(blocks["occurrences"][0]).columns
    )
    codes, ids = (
        column.to_numpy() for column in _unpack_rows(answers, "codes", "ids").columns
    )
    code_to_index = np.full(blocks["n_groups"][0].as_py(), -1, np.int32)
    code_to_index[codes] = np.arange(len(codes))
    phrase = code_to_index[code]
    piece, position, phrase = (
        column[phrase >= 0] for column in (piece, position, phrase)
    )

    # This is a self-join on a sorted relation, so each row can only match the next one.
    is_adjacent = (piece[1:] == piece[:-1]) & (position[1:] == position[:-1] + 1)
    piece, position, tail = (
        column[1:][is_adjacent] for column in (piece, position, phrase)
    )
    code, pairs = pd.factorize(phrase[:-1][is_adjacent].astype(np.int64) << 32 | tail)
    keys = {
        name: ids[indices]
        for name, indices in zip(_PHRASE_KEY, np.divmod(pairs, 1 << 32))
    }
    n_overlap = blocks["n_borrowed"][0].as_py()
    groups = pa.table({**keys, "count": _counts(position, code, n_overlap)})
    return pa.table(
        {**_block(piece, position, code, groups, n_overlap), "block": blocks["block"]}
    )


def _resolve_phrase_text(frequent: DataFrame, subphrases: DataFrame) -> DataFrame:
    """Reconstruct each phrase's language and text by joining to its head and tail."""
    heads = subphrases.select(F.col("id").alias("head"), "lang", "phrase")
    tails = subphrases.select(
        F.col("id").alias("tail"), F.substring_index("phrase", " ", -1)
    )
    joined = frequent.join(heads.hint("merge"), "head")
    joined = joined.join(tails.toDF("tail", "last").hint("merge"), "tail")
    return joined.select(
        "id", "lang", F.concat_ws(" ", "phrase", "last").alias("phrase"), "count"
    )


def find_frequent_phrases(
    docs: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    block_words: int = BLOCK_WORDS,
    folder: str | None = None,
) -> DataFrame:
    """Find the phrases that occur at least ``min_count`` times in a language.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. Only ASCII letters are lowercased.
    Occurrences may overlap, but never cross a document boundary or one of ``PHRASE_DELIMITERS``.
    The empty phrase holds the language's total word count. Each task keeps about ``block_words``
    occurrences in memory, which does not affect the result. Output is materialized in ``folder``.

    Null or empty text has no words, and a null ``lang`` defaults to ``und``. Long texts are counted
    in full, block by block, and rows are not deduplicated. Other columns are ignored, and empty
    input returns no rows.
    """
    if min(min_count, max_words, block_words) < 1:
        raise ValueError("counts and sizes must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.concat(F.lit(PHRASE_DELIMITERS[:1]), jobs.text_bytes()).alias("text"),
    )
    blocks = jobs.map_batches(
        texts, partial(_build_word_blocks, block_words, max_words - 1), _BLOCK_SCHEMA
    )
    relation = blocks.withColumn("block", F.monotonically_increasing_id())

    results = []
    with ExitStack() as stack:
        for n_words in range(1, max_words + 1):
            with stack.pop_all():  # Delete the previous relation as soon as this one is written.
                scratch_dir = stack.enter_context(scratch_folder(spark, "occurrences"))
                relation = jobs.materialize(relation, scratch_dir)
            key = _WORD_KEY if n_words == 1 else _PHRASE_KEY
            phrases, id_lookups = _count_phrases(relation, key, min_count, scratch_dir)
            if n_words == 1:
                phrases = phrases.withColumn(
                    "phrase", F.col("word").cast("string")
                ).drop("word")
            else:
                phrases = _resolve_phrase_text(phrases, results[-1])
            results.append(
                jobs.materialize(phrases, folder).withColumn("n_words", F.lit(n_words))
            )
            occurrences, schema = (
                relation.drop("groups"),
                f"{_BLOCK_SCHEMA}, block long",
            )
            relation = jobs.map_cogroups(
                occurrences, id_lookups, "block", _extend_phrases, schema
            )

    n_words = (
        F.when(F.col("phrase") == "", 0).otherwise(F.col("n_words")).alias("n_words")
    )
    return union_by_name(*results).select("lang", "phrase", n_words, "count")


def _slice_phrase(start: Column | int, n_words: Column) -> Column:
    """Return ``n_words`` consecutive words of ``phrase`` from the one-based position ``start``."""
    return F.array_join(F.slice(F.split("phrase", " "), start, n_words), " ")


def _drop_subsumed_phrases(
    candidates: DataFrame, subsumption_percent: int
) -> DataFrame:
    size, n_words = F.col("size"), F.col("n_words")
    subphrases = (
        candidates.where(n_words > 2)
        .withColumn("size", F.explode(F.sequence(F.lit(2), n_words - 1)))
        .withColumn("first", F.explode(F.sequence(F.lit(1), n_words - size + 1)))
        .groupBy("lang", _slice_phrase(F.col("first"), size).alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = 100 * F.col("longer") >= subsumption_percent * F.col("a")
    joined = candidates.join(subphrases.hint("merge"), ["lang", "phrase"], "left")
    return joined.where(F.isnull("longer") | ~is_subsumed)


def _with_weakest_split(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    k, n_words = F.col("k"), F.col("n_words")
    splits = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), n_words - 1)))
    for side, part in (
        ("l", _slice_phrase(1, k)),
        ("r", _slice_phrase(k + 1, n_words - k)),
    ):
        counts = phrases.select("lang", "phrase", "count").toDF("lang", "part", side)
        splits = splits.withColumn("part", part).join(
            counts.hint("merge"), ["lang", "part"]
        )
    # Decimals keep the products exact up to 10^16 occurrences.
    count_sql, left_sql = (f"cast({name} AS decimal(19))" for name in "al")
    score = F.expr(f"({SCORE_SCALE} * {count_sql} * a) div ({left_sql} * r)").alias(
        "score"
    )
    weakest = F.min(F.struct(score, k, "l", "r")).alias("cut")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest)
        .select("lang", "phrase", "a", "cut.*")
    )


def rank_collocations(
    phrases: DataFrame, max_per_language: int = 2000, subsumption_percent: int = 50
) -> DataFrame:
    """Rank multi-word phrases from ``find_frequent_phrases`` within each ``lang``, starting at 1.

    Splitting a phrase with count ``a`` gives two parts with counts ``l`` and ``r``. Its ``score``
    is the minimum of a * a / (l * r) over all splits, in integer millionths; ties use the first
    split. A phrase is dropped if a longer one containing it has at least ``subsumption_percent``
    percent of its count. Equal scores are ordered by descending count, then by the phrase's UTF-8
    bytes. ``n`` is the language's total word count.
    """
    candidates = phrases.where("n_words > 1").withColumnRenamed("count", "a")
    scored = _with_weakest_split(
        _drop_subsumed_phrases(candidates, subsumption_percent), phrases
    )
    order = [F.desc("score"), F.desc("a"), "phrase"]
    top_phrases = top_n_per_key(scored, ["lang"], order, max_per_language, "rank")
    totals = phrases.where("n_words = 0").select("lang", F.col("count").alias("n"))
    return join_summary(top_phrases, totals, ["lang"]).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )
