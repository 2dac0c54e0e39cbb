"""Helpers for materializing intermediate tables and running Spark jobs concurrently.

Intermediate tables are written under ``spark.checkpoint.dir``, which all executors share,
so losing an executor only requires retrying its running tasks.
"""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wardbook.filesystem import HadoopPath

MAX_CONCURRENT_JOBS = 8
ONE_PARTITION_BYTES = 1 << 20

T = TypeVar("T")
R = TypeVar("R")

_root_lock = threading.Lock()
_enclosing_folder: ContextVar[str | None] = ContextVar("enclosing_folder", default=None)


def _get_work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _root_lock:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if root:
            return root
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="wardbook-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        sc.setCheckpointDir(temp_dir.name)
        return sc.getCheckpointDir()


def new_work_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path in the shared work folder.

    Set ``lasting`` to exempt the path from ``temporary_tables`` cleanup.
    """
    root = (None if lasting else _enclosing_folder.get()) or _get_work_root(spark)
    return f"{root.rstrip('/')}/wardbook-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary folder and delete it when the context exits."""
    folder = HadoopPath(spark, new_work_path(spark, label))
    folder.make_folder()
    try:
        yield folder.path
    finally:
        folder.filesystem.delete(folder.hadoop_path, True)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that operators created within this context."""
    with scratch_folder(spark, "tables") as folder:
        token = _enclosing_folder.set(folder)
        try:
            yield
        finally:
            _enclosing_folder.reset(token)


def materialize(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, to truncate lineage and get size statistics."""
    spark = frame.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else new_work_path(spark, "table")
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count high enough to keep the cluster busy."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def get_max_partition_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate: a table's size on disk, or a huge value if unknown."""
    return int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= ONE_PARTITION_BYTES


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame to one partition, so grouping and sorting need no shuffle."""
    return df.coalesce(1) if is_small(df) else df


def materialize_summary(frame: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize ``frame`` and coalesce the result to one partition if it is small."""
    return coalesce_if_small(materialize(frame, folder))


def map_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run ``job`` on each item in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], R]) -> list[R]:
    """Run ``jobs`` with ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda job: job(), jobs)
