"""Spark utilities shared by the corpus operators."""

from __future__ import annotations

import io
import itertools
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardbook.filesystem import HadoopPath
from wardbook.llm import ragged
from wardbook.workspace import new_work_path

Batches = Iterator[pa.RecordBatch]

# Bytes of text that a task processes at a time, which bounds its memory use.
CHUNK_BYTES = 2 << 20

_PACKAGE_DIR = Path(__file__).parents[1]
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ZSTD_LEVEL_KEY = "parquet.compression.codec.zstd.level"

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()
_conf_lock = threading.Lock()
_saved_conf: WeakKeyDictionary[SparkSession, dict[str, list[str]]] = WeakKeyDictionary()


def ship_package(spark: SparkSession) -> None:
    """Ship wardbook to the executors once per application, so they do not need it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                name = source.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(name, source.read_bytes())
        zip_path = HadoopPath(
            spark, f"{new_work_path(spark, 'code', lasting=True)}.zip"
        )
        zip_path.create_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_app_ids.add(sc.applicationId)


def text_bytes(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` (as bytes) to avoid conflicts with other columns."""
    return docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))


def nest_document(docs: DataFrame) -> DataFrame:
    """Keep ``text`` and nest the other columns in a ``document`` struct to avoid name collisions."""
    return docs.select(
        "text", F.struct("*").withField("text", F.lit("")).alias("document")
    )


def unnest_document(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``document`` struct, merging in the current ``text`` and ``extra_columns``."""
    document = F.col("document")
    for name in ("text", *extra_columns):
        document = document.withField(name, F.col(name))
    return docs.select(document.alias("document")).select("document.*")


@contextmanager
def _override_conf(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Override a session config, restoring it once the last concurrent override exits."""
    with _conf_lock:
        saved_values = _saved_conf.setdefault(spark, {}).setdefault(setting, [])
        saved_values.append(spark.conf.get(setting))
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _conf_lock:
            spark.conf.set(setting, saved_values.pop())


def limit_arrow_batch_bytes(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of the Arrow batches sent to Python by jobs that run in this context.

    The executor holds two off-heap copies of a batch and the Python worker holds a third. Spark
    closes a batch only after a row exceeds the limit, so the limit leaves headroom for that row.
    """
    return _override_conf(spark, _BATCH_BYTES_KEY, str(CHUNK_BYTES // 2))


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet in the shared work folder and read it back, so it is computed once.

    Corpus-scale tables are compressed with zstd. Their shuffle files are cleaned up as soon as the
    write completes, since they are no longer needed.
    """
    spark = df.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_path(spark, "corpus")
    with _override_conf(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.option(_ZSTD_LEVEL_KEY, 1).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def buffer_batches(batches: Batches) -> Batches:
    """Buffer all batches compressed, then yield them. The caller must bound the partition size.

    Spark keeps sending input as long as the worker reads it. A fast function with large output can
    therefore fill the socket in both directions, and such tasks have been seen to hang
    indefinitely. Buffering the output keeps reads and writes from overlapping.
    """
    if (first_batch := next(batches, None)) is None:
        return
    buffer = pa.BufferOutputStream()
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, first_batch.schema, options=write_options) as writer:
        for batch in itertools.chain([first_batch], batches):
            writer.write_batch(batch)
    yield from pa.ipc.open_stream(
        buffer.getvalue(), options=pa.ipc.IpcReadOptions(use_threads=False)
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as a single table. The caller must bound the group size."""
    ship_package(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each pair. The caller must bound the group size."""
    ship_package(left.sparkSession)
    cogrouped = left.groupBy(key).cogroup(right.groupBy(key))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: func(left_group, right_group), schema
    )


def with_computed_columns(
    df: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: str,
    *inputs: Column | str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``inputs``, replacing any of the same name."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    def compute_struct(*columns: pa.Array) -> pa.Array:
        return func(*columns).to_struct_array()

    computed = F.arrow_udf(compute_struct, return_type)(*inputs)
    return df.withColumns({name: computed[name] for name in return_type.names})


def with_text_metrics(
    docs: DataFrame,
    func: Callable[..., pa.RecordBatch],
    schema: str,
    *extra_columns: str,
) -> DataFrame:
    """Add the columns that ``func`` computes from ``text``, processed in bounded-size chunks.

    ``func`` also receives the corresponding rows of ``extra_columns``.
    """

    def compute_in_chunks(*columns: pa.Array) -> pa.RecordBatch:
        chunks = ragged.portions(ragged.unpack(columns[0])[1], CHUNK_BYTES)
        return pa.concat_batches(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return with_computed_columns(
        docs, compute_in_chunks, schema, text_bytes(), *extra_columns
    )


def list_column_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return (
        ragged.whole(column)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(column), -1)
    )


def matrix_to_list_column(matrix: np.ndarray) -> pa.Array:
    return ragged.lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def aggregate_matrix(
    df: DataFrame,
    shape: tuple[int, int],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a zero-initialized matrix by calling ``accumulate`` on each batch.

    Each partition computes a partial sum. The partial sums are then merged row by row on the
    executors, so the driver collects a single matrix regardless of the partition count.
    """

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"row": nonzero_rows, "cells": matrix_to_list_column(total[nonzero_rows])}
        )

    def sum_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, shape[1]))
        for batch in batches:
            row_idx = batch["row"][:1]
            total += list_column_to_matrix(batch["cells"]).sum(axis=0)
        yield pa.record_batch({"row": row_idx, "cells": matrix_to_list_column(total)})

    schema = "row long, cells array<double>"
    row_sums = (
        map_batches(df, sum_partition, schema)
        .groupBy("row")
        .applyInArrow(sum_row, schema)
    )
    collected = row_sums.toArrow()
    matrix = np.zeros(shape)
    if collected.num_rows:
        matrix[collected["row"].to_numpy()] = list_column_to_matrix(collected["cells"])
    return matrix
