"""Append-only CSV logs that stay fast to read regardless of the number of appends."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wardbook.filesystem import HadoopPath
from wardbook.sources.csv_files import read_csv, read_external_csv, write_csv
from wardbook.sources.schemas import Schema
from wardbook.sources.store import PARTITION_COLUMN, Store


class _CsvStore(Store):
    def _read_files(self, paths: list[str]) -> DataFrame:
        return read_csv(self.spark, paths, self.schema)

    def _write_files(self, df: DataFrame, path: str) -> None:
        write_csv(df, path, partition_by=[PARTITION_COLUMN])


@dataclass(frozen=True)
class CsvLog:
    """An append-only log backed by a ``Store`` of CSV files. A missing directory is an empty log.

    Each append atomically commits its rows together with a metadata note. It first compacts any
    month partition that spans too many directories, so readers open one commit and a bounded number
    of directories per month. Compaction is a separate commit, so an interrupted job cannot apply it
    partially or twice.

    CSV files directly under the root directory are legacy data and are read in place.
    """

    spark: SparkSession
    path: str
    schema: Schema
    date_column: str | None = None

    def exists(self) -> bool:
        return self._store.exists() or bool(
            self._older_files() or self._uncommitted_appends()
        )

    def note(self) -> dict[str, Any]:
        """Return the last append's metadata, or ``{}`` if the legacy files have changed since."""
        metadata = dict(self._store.latest().note)
        return (
            metadata if metadata.pop("older_files", None) == self._older_files() else {}
        )

    def read(
        self, month_filter: Callable[[str], bool] = lambda month: True
    ) -> DataFrame:
        """Read the months (``yyyy-MM``) that match ``month_filter``.

        The filter only prunes partitions, so the result may include rows from other months.
        """
        partitions = self._store.latest().folders
        selected_partitions = {
            month: names for month, names in partitions.items() if month_filter(month)
        }
        dfs = [self._store.read_folders(selected_partitions)]
        if legacy_paths := [f"{self.path}/{name}" for name in self._older_files()]:
            dfs.append(read_external_csv(self.spark, legacy_paths, self.schema))
        if uncommitted_paths := self._uncommitted_appends():
            dfs.append(read_csv(self.spark, uncommitted_paths, self.schema))
        return reduce(DataFrame.union, dfs)

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        if uncommitted_paths := self._uncommitted_appends():
            self._store.append(read_csv(self.spark, uncommitted_paths, self.schema))
        self._store.consolidate()
        self._store.append(rows, older_files=self._older_files(), **metadata)

    def last_appended(self) -> DataFrame:
        """Read back the rows written by the append that just completed."""
        commit = self._store.latest()
        latest_dirs = {month: commit.folders[month][-1:] for month in commit.written}
        return self._store.read_folders(latest_dirs)

    @property
    def _store(self) -> Store:
        return _CsvStore(self.spark, self.path, self.schema, self.date_column)

    def _older_files(self) -> dict[str, int]:
        """Return the size of each legacy CSV file, keyed by file name."""
        root_dir = HadoopPath(self.spark, self.path)
        return {
            name: (root_dir / name).size()
            for name in root_dir.names()
            if name.endswith(".csv")
        }

    def _uncommitted_appends(self) -> list[str]:
        """Return the paths of completed appends in the legacy layout.

        That layout had one directory per append and no commits. The first commit migrates them.
        """
        if self._store.exists():
            return []
        root_dir = HadoopPath(self.spark, self.path)
        completed_dirs = set(root_dir.folders_of("added-*/_SUCCESS"))
        data_paths = root_dir.matches("added-*/{*.csv,log_month=*}")
        return [
            path for path in data_paths if path.rpartition("/")[0] in completed_dirs
        ]
