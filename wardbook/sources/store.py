"""Versioned Parquet tables with atomic commits and snapshot reads.

Plain Parquet cannot overwrite its own input, and a partial write loses or duplicates rows. Every
write therefore goes to a new folder, and a small commit file then lists each month's folders::

    <store>/commits/0000000002.json
    <store>/data/0000000001-<id>/store_month=2021-11/part-...parquet
    <store>/data/0000000002-<id>/store_month=2021-12/part-...parquet

This module never deletes data; ``superseded`` lists the folders that are eligible for cleanup.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.filesystem import HadoopPath
from wardbook.functions.clock import month_label
from wardbook.sources.month_buckets import BUCKET_COLUMN
from wardbook.sources.schemas import Schema, to_ddl

PARTITION_COLUMN = "store_month"
UNDATED_PARTITION = "undated"

# Name of both a flag column and a partition. Flagged rows are written to this partition instead of
# their month, so they can be retracted without rewriting other partitions.
PROVISIONAL = "provisional"

MAX_FOLDERS_PER_MONTH = 32


def empty_frame(spark: SparkSession, schema: Schema) -> DataFrame:
    null_exprs = (
        f"cast(null as {data_type}) as `{name}`" for name, data_type in schema.items()
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def count_folders_to_skip_compaction(sizes: list[int]) -> int:
    """Count the leading folders, oldest first, that are each larger than all later ones combined.

    The count is capped below half the folder limit, so compaction leaves room for many appends.
    """
    max_skipped = (MAX_FOLDERS_PER_MONTH - 1) // 2
    return next(
        (i for i in range(max_skipped) if sizes[i] <= sum(sizes[i + 1 :])), max_skipped
    )


@dataclass(frozen=True)
class Commit:
    """A snapshot of a store. Version 0 represents a store that does not exist yet."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    written: list[str] = field(default_factory=list)
    note: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Store:
    """A single-writer table partitioned by the month of ``date_column``."""

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str | None = None
    compression: str = "snappy"

    def latest(self) -> Commit:
        """Return the latest commit.

        Versions are contiguous, so binary search keeps this fast even for a long streaming history.
        """
        upper_bound = 1
        while self._record(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound), True, key=lambda v: not self._record(v).exists()
        )
        return self._commit(version)

    def changed_since(self, marker_key: str) -> set[str]:
        """Return the months changed since the last commit with ``marker_key`` set in its ``note``."""
        latest = baseline = self.latest()
        while baseline.version and not baseline.note.get(marker_key):
            baseline = self._commit(baseline.version - 1)
        latest_folders = latest.folders
        baseline_folders = baseline.folders
        return {
            month
            for month in latest_folders
            if latest_folders[month] != baseline_folders.get(month)
        }

    def exists(self) -> bool:
        return self._record(1).exists()

    def read(self, months: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given months (default: all), unaffected by later commits."""
        folders = self.latest().folders
        if months is not None:
            folders = {month: folders.get(month, []) for month in months}
        return self.read_folders(folders)

    def read_folders(self, folders: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            self._data(name, month)
            for month, names in folders.items()
            for name in names
        ]
        return (
            self._read_files(paths) if paths else empty_frame(self.spark, self.schema)
        )

    def months_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``, at most one per calendar month."""
        return {
            month for (month,) in rows.select(self._month(rows)).distinct().collect()
        }

    def replace(
        self, rows: DataFrame, months: Collection[str] | None = None, **metadata: Any
    ) -> None:
        """Atomically drop the given months (default: all) and add ``rows``.

        Rows already partitioned by ``MonthBuckets`` are written without another shuffle.
        """
        parent = self.latest()
        retained = set() if months is None else parent.folders.keys() - months
        self._add(
            parent,
            {month: parent.folders[month] for month in sorted(retained)},
            rows,
            metadata,
        )

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        self.replace(rows, months=[], **metadata)

    def consolidate(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the small folders of each month that has reached ``MAX_FOLDERS_PER_MONTH``.

        Old folders larger than all later ones combined are skipped, so a few late rows never
        rewrite most of a month, and a row is rewritten about once each time its month doubles.
        ``combine`` may reduce the compacted rows, which can be any subset of their month.
        """
        commit = self.latest()
        retained, to_compact = dict(commit.folders), {}
        for month, names in commit.folders.items():
            if len(names) >= MAX_FOLDERS_PER_MONTH:
                sizes = [
                    HadoopPath(self.spark, self._data(name, month)).size()
                    for name in names
                ]
                num_skipped = count_folders_to_skip_compaction(sizes)
                retained[month], to_compact[month] = (
                    names[:num_skipped],
                    names[num_skipped:],
                )
        if to_compact:
            self._add(
                commit, retained, combine(self.read_folders(to_compact)), commit.note
            )

    def superseded(self) -> list[str]:
        """List unreferenced partition folders, including those orphaned by interrupted runs."""
        commit = self.latest()
        return [
            self._data(folder, month)
            for folder in HadoopPath(self.spark, f"{self.path}/data").names()
            if int(folder.partition("-")[0]) <= commit.version
            for month in self._months_in(folder)
            if folder not in commit.folders.get(month, [])
        ]

    def _add(
        self,
        parent: Commit,
        retained: dict[str, list[str]],
        rows: DataFrame,
        metadata: dict,
    ) -> None:
        """Write ``rows`` to a new folder and commit it with ``parent``'s ``retained`` folders."""
        version = parent.version + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        output_df = rows.select(*self.schema, self._month(rows))
        if BUCKET_COLUMN not in rows.columns:
            # Rebalance to avoid small files and to split large months across tasks.
            output_df = output_df.hint("rebalance", PARTITION_COLUMN)
        self._write_files(output_df, f"{self.path}/data/{folder}")

        written_months = self._months_in(folder)
        folders = retained | {
            month: [*retained.get(month, []), folder] for month in written_months
        }
        commit = Commit(version, folders, written_months, metadata)
        self._record(version).create_text(json.dumps(asdict(commit), indent=1))

    def _read_files(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self.schema)).parquet(*paths)

    def _write_files(self, df: DataFrame, path: str) -> None:
        df.write.partitionBy(PARTITION_COLUMN).option(
            "compression", self.compression
        ).parquet(path)

    def _commit(self, version: int) -> Commit:
        return (
            Commit(**json.loads(self._record(version).read_text()))
            if version
            else Commit()
        )

    def _record(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/commits/{version:010d}.json")

    def _data(self, folder: str, month: str) -> str:
        return f"{self.path}/data/{folder}/{PARTITION_COLUMN}={month}"

    def _month(self, rows: DataFrame) -> Column:
        provisional_exprs = (
            [F.when(F.col(PROVISIONAL), PROVISIONAL)]
            if PROVISIONAL in rows.columns
            else []
        )
        month_exprs = [month_label(self.date_column)] if self.date_column else []
        return F.coalesce(
            *provisional_exprs, *month_exprs, F.lit(UNDATED_PARTITION)
        ).alias(PARTITION_COLUMN)

    def _months_in(self, folder: str) -> list[str]:
        names = HadoopPath(self.spark, f"{self.path}/data/{folder}").names()
        prefix = f"{PARTITION_COLUMN}="
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
