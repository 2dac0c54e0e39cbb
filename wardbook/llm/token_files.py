"""Read and write a tokenized corpus in a compact file format.

Token ids are replaced by their frequency rank, most frequent first, so that most fit in one byte.
The ranks are then encoded with Stream VByte. A corpus is a directory of three Parquet tables, which
provides checksums, commits that tolerate executor loss, and lookup by ``doc_id``:

- ``ranks``: ``rank``, ``token_id`` and ``occurrences`` of every id in the corpus.
- ``tokens``: one file per shard, sorted by ``doc_id`` within and across files. Each document has
  its ``shard``, token ``offset`` in that shard, ``n_tokens``, and ``control`` and ``data`` bytes.
- ``shards``: the ``start`` offset of each ``shard`` in the corpus, and its ``n_tokens``. It is
  written last, so a directory without it is incomplete and cannot be read.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from wardbook.filesystem import HadoopPath
from wardbook.llm import jobs, ragged, stream_vbyte
from wardbook.llm.jobs import CHUNK_BYTES, Batches
from wardbook.llm.tokenizer import (
    ID_TYPE,
    load_tokenizer,
    read_definition,
    worker_encoder,
)
from wardbook.workspace import scratch_folder

_TOKENIZED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "ids": pa.binary(), "occurrences": pa.list_(pa.int64())}
)
_TOKENS_SCHEMA = (
    "doc_id long, shard int, offset long, n_tokens long, control binary, data binary"
)
_RANKS_SCHEMA = "rank long, token_id int, occurrences long"
_SHARDS_SCHEMA = "shard int, n_tokens long, start long"


def _tokenize(batches: Batches, definition: str, end_id: int, highest: int) -> Batches:
    """Yield one ``ids`` row per document, then one row of per-id ``occurrences`` totals."""
    occurrences = np.zeros(highest + 1, np.int64)
    for batch in ragged.split_batches_by_size(batches, "text", 2 * CHUNK_BYTES):
        ids, offsets = worker_encoder(definition).encode(batch["text"], end_id)
        occurrences += np.bincount(ids, minlength=len(occurrences))
        packed_ids = ragged.pack(ids.astype(np.min_scalar_type(highest)), offsets)
        null_occurrences = pa.nulls(len(batch), pa.list_(pa.int64()))
        yield pa.record_batch(
            [batch["doc_id"], packed_ids, null_occurrences], _TOKENIZED_SCHEMA
        )
    yield pa.RecordBatch.from_pylist([{"occurrences": occurrences}], _TOKENIZED_SCHEMA)


def _rank_ids_by_frequency(tokenized_df: DataFrame) -> pa.Table:
    """Collect the ``ranks`` table (bounded by vocabulary size), breaking ties by ascending id."""
    counts = tokenized_df.select(
        F.posexplode("occurrences").alias("token_id", "n")
    ).where("n > 0")
    totals = counts.groupBy("token_id").agg(F.sum("n").alias("occurrences")).toArrow()
    ranked = totals.sort_by([("occurrences", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(ranked.num_rows)))


def _encode_shard(batches: Batches, rank_of: np.ndarray, id_type: np.dtype) -> Batches:
    tokens_written = 0
    for batch in ragged.split_batches_by_size(batches, "ids", CHUNK_BYTES // 4):
        ids, offsets = ragged.unpack(batch["ids"], id_type)
        control, data = stream_vbyte.encode(rank_of.take(ids), offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": batch["shard"],
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "control": control,
                "data": data,
            }
        )
        tokens_written += len(ids)


def _write_shard_offsets(spark: SparkSession, path: str) -> None:
    by_shard = (
        spark.read.schema(_TOKENS_SCHEMA).parquet(f"{path}/tokens").groupBy("shard")
    )
    sizes = by_shard.agg(F.sum("n_tokens").alias("n_tokens")).toArrow().sort_by("shard")
    starts = pa.array(ragged.lengths_to_offsets(sizes["n_tokens"].to_numpy())[:-1])
    shards = spark.createDataFrame(sizes.append_column("start", starts), _SHARDS_SCHEMA)
    shards.coalesce(1).write.parquet(f"{path}/shards")


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 25,
) -> None:
    """Tokenize each full text once, append ``end_id``, and write the corpus to a new directory.

    Null and empty texts produce only ``end_id``. Documents are never split across shards, and rows
    are not deduplicated. Null ``doc_id`` values sort first, and ties are broken by a hash of the
    tokens. An empty input produces an empty corpus. Other columns are ignored.
    """
    spark = docs.sparkSession
    if HadoopPath(spark, path).names():
        raise FileExistsError(f"{path} is not empty")
    definition = read_definition(tokenizer_file)
    max_id = max(end_id, *load_tokenizer(definition).get_vocab().values())

    with scratch_folder(spark, "tokens") as scratch_dir:
        tokenize = partial(
            _tokenize, definition=definition, end_id=end_id, highest=max_id
        )
        texts_df = jobs.select_id_and_text(docs)
        schema = from_arrow_schema(_TOKENIZED_SCHEMA)
        tokenized_df = jobs.materialize(
            jobs.map_batches(texts_df, tokenize, schema), scratch_dir
        )

        ranks = _rank_ids_by_frequency(tokenized_df)
        spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
            f"{path}/ranks"
        )
        id_to_rank = np.zeros(max_id + 1, ID_TYPE)
        id_to_rank[ranks["token_id"].to_numpy()] = ranks["rank"].to_numpy()

        n_shards = max(
            1, math.ceil(ranks["occurrences"].to_numpy().sum() / shard_tokens)
        )
        sort_keys = ["doc_id", "digest"]
        sorted_df = (
            tokenized_df.where(F.isnotnull("ids"))
            .withColumn("digest", F.xxhash64("ids"))
            .repartitionByRange(n_shards, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", F.spark_partition_id().alias("shard"), "ids")
        )
        encode = partial(
            _encode_shard, rank_of=id_to_rank, id_type=np.min_scalar_type(max_id)
        )
        encoded_df = jobs.map_batches(sorted_df, encode, _TOKENS_SCHEMA)
        encoded_df.write.parquet(f"{path}/tokens", compression="none")
    _write_shard_offsets(spark, path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus ``start`` offset, ``n_tokens`` and original ``ids``.

    The ids are little-endian unsigned 32-bit integers: ``numpy.frombuffer(ids, "<u4")``.
    """
    ranks = (
        spark.read.schema(_RANKS_SCHEMA)
        .parquet(f"{path}/ranks")
        .toArrow()
        .sort_by("rank")
    )
    rank_to_id = ranks["token_id"].to_numpy().astype(ID_TYPE)

    def decode(batches: Batches) -> Batches:
        for batch in ragged.split_batches_by_size(batches, "data", CHUNK_BYTES // 8):
            lengths = batch["n_tokens"].to_numpy()
            ids = rank_to_id.take(
                stream_vbyte.decode(batch["control"], batch["data"], lengths)
            )
            meta = batch.select(["doc_id", "start", "n_tokens"])
            yield meta.append_column(
                "ids", ragged.pack(ids, ragged.lengths_to_offsets(lengths))
            )

    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .select("shard", "start")
    )
    encoded_df = (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .join(shards, "shard")
    )
    docs = encoded_df.withColumn("start", F.col("start") + F.col("offset"))
    return jobs.map_batches(
        docs, decode, "doc_id long, start long, n_tokens long, ids binary"
    )
