"""Base class and state management shared by all streaming jobs.

Hospital rows arrive months late and may supersede earlier ones, so no watermark is safe and state
never expires. State is therefore kept in stores partitioned by event month rather than in executor
memory, and a micro-batch reads only the months it affects. Merges are order-independent, so batch
boundaries do not affect the result. Each commit records its batch id to detect batches that Spark
replays after a restart.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardbook.sources.schemas import columns
from wardbook.sources.store import UNDATED_PARTITION, Store

CombineFn = Callable[[DataFrame], DataFrame]


class LiveTable(ABC):
    """A streaming result table, stored with its state and checkpoint under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, as Spark may replay it after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``5 minutes``) or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = stream_df.writeStream.foreachBatch(self.absorb).trigger(**trigger)
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream_df: DataFrame, every: str | None = None) -> DataFrame:
        """Process the data that has arrived since the last call, and return the result.

        If ``every`` is set, keep processing at that interval until the query is stopped.
        """
        self.start(stream_df, every).awaitTermination()
        return self.read()

    def _store(
        self, name: str, schema_spec: str, date_column: str | None = None
    ) -> Store:
        return Store(
            self.spark, f"{self.folder}/{name}", columns(schema_spec), date_column
        )


def merge_batch(
    store: Store, batch_df: DataFrame, batch_id: int, combine: CombineFn
) -> list[str]:
    """Merge a batch into a small store by rewriting the affected months; return those written."""
    if store.latest().note.get("batch_id") != batch_id:
        can_prune = (
            store.date_column
            and store.exists()
            and UNDATED_PARTITION not in store.latest().folders
        )
        months = store.months_of(batch_df) if can_prune else None
        merged_df = combine(
            store.read(months).unionByName(batch_df.select(*store.schema))
        )
        store.replace(merged_df, months, batch_id=batch_id)
    return store.latest().written


def append_batch(
    store: Store, batch_df: DataFrame, batch_id: int, combine: CombineFn
) -> DataFrame:
    """Apply ``combine`` to a batch, append the result and return the appended rows.

    Intended for stores that are too large to rewrite.
    """
    if store.latest().note.get("batch_id") != batch_id:
        store.consolidate(combine)
        store.append(combine(batch_df.select(*store.schema)), batch_id=batch_id)
    commit = store.latest()
    return store.read_folders(
        {month: commit.folders[month][-1:] for month in commit.written}
    )


def append_batch_with_changelog(
    store: Store,
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    combine: CombineFn,
) -> DataFrame:
    """Append a batch with ``append_batch`` and return the resulting changelog.

    ``combine`` reduces rows to one per key. For each key in the batch, the changelog has the
    current row with ``sign`` 1 and the previous row, if any, with ``sign`` -1. Only the batch is
    written, and unless it is large, only the rows matching its keys are shuffled.
    """
    appended_df = append_batch(store, batch_df, batch_id, combine)
    commit = store.latest()
    previous_folders = {month: commit.folders[month][:-1] for month in commit.written}
    if not any(previous_folders.values()):
        return appended_df.withColumn("sign", F.lit(1))

    join_key = F.struct(*keys).alias("key")
    existing_df = store.read_folders(previous_folders).select("*", join_key)
    matched_df = existing_df.join(
        appended_df.select(join_key), "key", "left_semi"
    ).drop("key")
    after_df = combine(matched_df.unionByName(appended_df))
    before_df = combine(matched_df)
    return after_df.withColumn("sign", F.lit(1)).unionByName(
        before_df.withColumn("sign", F.lit(-1))
    )
