"""BPE encoding via a table of distinct words, and decoding via a vocabulary lookup table.

A corpus has far fewer distinct words than word occurrences, so only distinct words are encoded. To
avoid shuffling repeated occurrences, documents are grouped into blocks and each block is
dictionary-encoded: it stores its distinct words and a dictionary index (slot) per word position.
The dictionary entries are partitioned by word, and each task builds its partition of the word table
and joins it to those entries, so both steps share one shuffle. Even the most frequent word has only
one entry per block.

Blocks are large so that words repeat within them, but texts are split, and positions are stored and
resolved, one chunk at a time. Decoding runs a second Python worker in each task, so both workers
must keep their memory usage low.
"""

from __future__ import annotations

import itertools
import json
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.llm import jobs, ragged
from wardbook.llm.jobs import Batches
from wardbook.llm.tokenizer import (
    SplitMode,
    load_tokenizer,
    piece_bytes,
    read_definition,
    detect_split_mode,
    worker_encoder,
)
from wardbook.workspace import scratch_folder

BLOCK_BYTES = 32 << 20

# Spark splits only where the tokenizer ends a word regardless of context.
_WORD_BOUNDARIES = {
    SplitMode.DROPS_SPACES: r"[ \n]+|(?=[,.])(?<=[a-zA-Z])",
    SplitMode.KEEPS_SPACES: r"(?= [\p{L}!-~])|(?=[,.\n])(?<=[a-zA-Z])",
}

# Delimits the words of a text sent to the Python worker. This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"

# Token IDs per row in the vocabulary join. Per-row overhead far exceeds the cost of a lookup.
IDS_PER_ROW = 16

_CHUNK_TYPE = "struct<doc_ids: array<long>, n_words: binary, slots: binary>"
_BLOCKS_SCHEMA = f"block long, words array<binary>, portions array<{_CHUNK_TYPE}>"
_WORD_USES_SCHEMA = "block long, slot int, ids binary"
_ENCODED_BLOCKS_SCHEMA = "block long, n_ids binary, ids binary"


class _DocumentChunk(NamedTuple):
    """A chunk of consecutive documents with dictionary-encoded words."""

    doc_ids: pa.Array
    n_words: np.ndarray
    words: pa.DictionaryArray


def _compress(values: np.ndarray) -> bytes:
    """Serialize integers as a count followed by four compressed byte planes.

    The planes are compressed separately because the high-order bytes are mostly zero.
    """
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    frames = (pa.compress(plane, "zstd", asbytes=True) for plane in planes)
    return b"".join([len(values).to_bytes(8, "little"), *frames])


def _decompress(scalar: pa.Scalar) -> np.ndarray:
    packed = scalar.as_py()
    count = int.from_bytes(packed[:8], "little")
    planes = np.frombuffer(pa.decompress(packed[8:], 4 * count, "zstd"), np.uint8)
    return np.stack(planes.reshape(4, count), axis=1).ravel().view("<u4")


def _split_chunk_into_words(batch: pa.RecordBatch) -> _DocumentChunk:
    word_lists = pc.split_pattern(batch["words"], _WORD_SEPARATOR)
    # Copy the IDs: they share a buffer with the texts and would otherwise keep them in memory.
    doc_ids = pa.concat_arrays([batch["doc_id"]])
    words = word_lists.flatten().dictionary_encode()
    return _DocumentChunk(doc_ids, word_lists.value_lengths().to_numpy(), words)


def _build_chunk_row(chunk: _DocumentChunk, slot_by_code: np.ndarray) -> pa.StructArray:
    row = {
        "doc_ids": ragged.lists(chunk.doc_ids, [0, len(chunk.doc_ids)]),
        "n_words": [_compress(chunk.n_words)],
        "slots": [_compress(slot_by_code[chunk.words.indices.to_numpy()])],
    }
    return pa.record_batch(row).to_struct_array()


def _build_block_row(block_id: int, chunks: list[_DocumentChunk]) -> pa.RecordBatch:
    """Merge the chunks' dictionaries, assigning the lowest slots to the most frequent words."""
    dictionaries = pa.chunked_array([chunk.words.dictionary for chunk in chunks])
    merged = dictionaries.dictionary_encode().chunks
    words = merged[0].dictionary
    chunk_codes = [array.indices.to_numpy() for array in merged]
    counts = np.zeros(len(words), np.int64)
    for chunk, codes in zip(chunks, chunk_codes, strict=True):
        counts[codes] += np.bincount(chunk.words.indices.to_numpy())
    by_frequency = np.argsort(-counts, kind="stable")
    slot_by_code = np.argsort(by_frequency).astype(np.uint32)
    rows = [
        _build_chunk_row(chunk, slot_by_code[codes])
        for chunk, codes in zip(chunks, chunk_codes)
    ]
    return pa.record_batch(
        {
            "block": [block_id],
            "words": ragged.lists(words.take(by_frequency), [0, len(words)]),
            "portions": ragged.lists(pa.concat_arrays(rows), [0, len(rows)]),
        }
    )


def _to_blocks(batches: Batches) -> Batches:
    block_ids = itertools.count(TaskContext.get().partitionId() << 32)
    chunks, size_bytes = [], 0
    for batch in ragged.split_batches_by_size(batches, "words", jobs.CHUNK_BYTES):
        if chunks and size_bytes + batch.nbytes > BLOCK_BYTES:
            yield _build_block_row(next(block_ids), chunks)
            chunks, size_bytes = [], 0
        chunks.append(_split_chunk_into_words(batch))
        size_bytes += batch.nbytes
    if chunks:
        yield _build_block_row(next(block_ids), chunks)
    # The worker outlives the task, and Arrow's memory pool would otherwise retain the freed memory.
    chunks.clear()
    pa.default_memory_pool().release_unused()


def _gather_ids(slots: pa.Table, id_type: np.dtype) -> pa.Table:
    """Pack the token IDs of a block's words into one row, ordered by slot."""
    ids, offsets = ragged.unpack(slots.sort_by("slot")["ids"], id_type)
    packed = {"n_ids": [_compress(np.diff(offsets))], "ids": [_compress(ids)]}
    return pa.table({"block": slots["block"][:1], **packed})


def _from_blocks(batches: Batches) -> Batches:
    """Expand blocks into one row per document, replacing each slot with its token IDs."""
    for block in (row for batch in batches for row in batch.to_struct_array()):
        ids = _decompress(block["ids"])
        n_ids = _decompress(block["n_ids"])
        ids_by_slot = ragged.pack(ids, ragged.lengths_to_offsets(n_ids))
        for chunk in block["portions"].values:
            slots = _decompress(chunk["slots"])
            n_words = _decompress(chunk["n_words"])
            token_ids, word_offsets = ragged.unpack(ids_by_slot.take(slots), "<i4")
            ids_by_doc = ragged.lists(
                token_ids, word_offsets[ragged.lengths_to_offsets(n_words)]
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_ids"].values, "ids": ids_by_doc}
            )


def _join_to_word_table(
    batches: Batches, definition: str, id_type: np.dtype
) -> Batches:
    """Build the word table incrementally from sorted batches and add each row's token ``ids``."""
    table = pa.schema({"word": pa.binary(), "ids": pa.binary()}).empty_table()
    for batch in batches:
        # The input is sorted, so only the last word of the previous batch can recur.
        table, words = table[-1:], batch["word"].unique()
        words = words.filter(pc.invert(pc.is_in(words, table["word"])))
        ids, offsets = worker_encoder(definition).encode_fragments(words.to_pylist())
        new_rows = pa.table(
            [words, ragged.pack(ids.astype(id_type), offsets)], schema=table.schema
        )
        table = pa.concat_tables([table, new_rows])
        matched_ids = table["ids"].take(pc.index_in(batch["word"], table["word"]))
        yield batch.drop_columns("word").append_column("ids", ragged.whole(matched_ids))


def _join_by_block(positions: DataFrame, ids: DataFrame) -> DataFrame:
    """Join each block's two rows in a dedicated task.

    Hash partitioning would assign several blocks to some tasks.
    """
    tasks = ids.select("block").repartition(1)
    tasks = jobs.materialize(
        tasks.withColumn("task", F.monotonically_increasing_id().cast("int"))
    )
    n_tasks = max(tasks.count(), 1)
    positions, ids = (
        df.join(F.broadcast(tasks), "block")
        .drop("block")
        .repartitionById(n_tasks, "task")
        for df in (positions, ids)
    )
    return positions.join(ids, "task")


def encode(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each full text, without adding special tokens.

    Null or empty texts produce no token IDs, and a very long text gets its own block. The output
    has one row per input row, including duplicates and null document IDs, so empty input gives
    empty output. Other columns are ignored. Each output partition holds one block.
    """
    definition = read_definition(tokenizer_file)
    split_mode = detect_split_mode(json.loads(definition))
    if split_mode is None:
        raise ValueError("this tokenizer's words cannot be encoded one by one")
    id_type = np.min_scalar_type(max(load_tokenizer(definition).get_vocab().values()))

    words = F.split(jobs.text_bytes().cast("string"), _WORD_BOUNDARIES[split_mode])
    delimited = F.call_function(
        "array_join", words, F.lit(_WORD_SEPARATOR).cast("string")
    )
    split_docs = docs.select(
        F.col("doc_id").cast("long"), delimited.cast("binary").alias("words")
    )

    with scratch_folder(docs.sparkSession, "word-ids") as ids_dir:
        with scratch_folder(docs.sparkSession, "words") as words_dir:
            with jobs.limit_arrow_batch_bytes(docs.sparkSession):
                blocks = jobs.materialize(
                    jobs.map_batches(split_docs, _to_blocks, _BLOCKS_SCHEMA), words_dir
                )
            block_words = blocks.select(
                "block", F.posexplode("words").alias("slot", "word")
            )
            block_words = block_words.repartition("word").sortWithinPartitions(
                F.xxhash64("word")
            )
            join_fn = partial(
                _join_to_word_table, definition=definition, id_type=id_type
            )
            joined = jobs.map_batches(block_words, join_fn, _WORD_USES_SCHEMA)
            joined, positions = jobs.materialize(joined, ids_dir), jobs.materialize(
                blocks.drop("words")
            )
        gather_fn = partial(_gather_ids, id_type=id_type)
        ids_by_block = jobs.materialize(
            jobs.map_groups(joined, ["block"], gather_fn, _ENCODED_BLOCKS_SCHEMA)
        )

    encoded_blocks = _join_by_block(positions, ids_by_block)
    return jobs.map_batches(encoded_blocks, _from_blocks, "doc_id long, ids array<int>")


def _build_vocabulary_table(
    spark: SparkSession, definition: str
) -> tuple[DataFrame, bytes]:
    """Return the ``id``-to-``piece`` lookup table and the decoder's piece separator."""
    decoder = json.loads(definition)["decoder"]
    tokenizer = load_tokenizer(definition)
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"a {decoder['type']} decoder is no look-up of pieces")
    added_tokens = tokenizer.get_added_tokens_decoder()
    pieces = {
        token_id: (
            piece_bytes(piece)
            if decoder and token_id not in added_tokens
            else piece.encode()
        )
        for piece, token_id in tokenizer.get_vocab().items()
    }
    table = pa.table(
        {"id": pa.array(pieces.keys(), pa.int32()), "piece": list(pieces.values())}
    )
    pieces = jobs.materialize(spark.createDataFrame(table).coalesce(1))
    return pieces.withColumn("piece", F.col("piece").cast("string")), (
        b"" if decoder else b" "
    )


def _concat_pieces(batches: Batches, separator: bytes) -> Batches:
    """Concatenate each document's pieces into one row. A non-null ``head`` starts a document."""

    def flush(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.concat_batches(buffered)
        starts = np.flatnonzero(rows["head"].is_valid())
        offsets = ragged.lengths_to_offsets(np.asarray(rows["piece"].is_valid()))
        pieces = ragged.lists(
            rows["piece"].drop_null(), offsets[np.append(starts, len(rows))]
        )
        decoded = pc.binary_join(pieces, pa.scalar(separator, rows["piece"].type))
        return pa.record_batch({"head": rows["head"].take(starts), "decoded": decoded})

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        if len(starts := np.flatnonzero(batch["head"].is_valid())):
            yield flush([*buffered, batch[: starts[-1]]])
            buffered, batch = [], batch[starts[-1] :]
        buffered.append(batch)
    if buffered:
        yield flush(buffered)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace the ``ids`` array with the ``decoded`` text, including special tokens.

    Each token ID is joined to its piece. The lookup table is only as large as the vocabulary, so it
    is broadcast, which keeps each row's IDs together and in order without a shuffle. Null or empty
    arrays decode to an empty string, and out-of-vocabulary IDs are skipped, matching the tokenizer.
    The output has one row per input row and preserves other columns, except one named ``decoded``.

    Each task buffers its partition's texts, compressed, until it has read all of their IDs.
    Partitions from ``encode`` or a file scan are bounded in size; repartition much larger ones
    first.
    """
    vocab, separator = _build_vocabulary_table(
        encoded.sparkSession, read_definition(tokenizer_file)
    )
    other_cols = [
        name for name in encoded.columns if name.lower() not in ("ids", "decoded")
    ]
    passthrough = [
        F.col("row")[name].alias(f"c{index}") for index, name in enumerate(other_cols)
    ]
    rows = encoded.select(F.struct("*").alias("row"), "ids")
    rows = rows.select(F.struct(*passthrough or [F.lit(0)]).alias("head"), "ids")

    last_index = F.greatest(F.size("ids") - 1, F.lit(0))
    starts = F.explode(F.sequence(F.lit(0), last_index, F.lit(IDS_PER_ROW)))
    offsets = range(IDS_PER_ROW)
    start = F.col("start")
    wide_df = rows.select("head", "ids", starts.alias("start")).select(
        F.when(start == 0, F.col("head")).alias("head"),
        *(F.get("ids", start + offset).alias(f"id{offset}") for offset in offsets),
    )
    for offset in offsets:
        lookup_df = F.broadcast(vocab.toDF(f"id{offset}", f"piece{offset}"))
        wide_df = wide_df.join(lookup_df, f"id{offset}", "left")
    piece_cols = [f"piece{offset}" for offset in offsets]
    piece = F.nullif(F.concat_ws(separator.decode(), *piece_cols), F.lit("")).cast(
        "binary"
    )
    pieces_df = wide_df.select("head", piece.alias("piece"))

    def assemble_texts(batches: Batches) -> Batches:
        return jobs.buffer_batches(_concat_pieces(batches, separator))

    schema = pieces_df.withColumnRenamed("piece", "decoded").schema
    decoded_df = jobs.map_batches(pieces_df, assemble_texts, schema)
    restored_cols = [
        F.col(f"head.c{index}").alias(name) for index, name in enumerate(other_cols)
    ]
    text = F.make_valid_utf8(F.col("decoded").cast("string"))
    return decoded_df.select(*restored_cols, text.alias("decoded"))
