"""Resolve and read a job's input tables."""

from __future__ import annotations

import os
from functools import cached_property
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from wardbook.filesystem import HadoopPath
from wardbook.period import Period
from wardbook.sources import state
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.csv_files import read_external_csv
from wardbook.sources.csv_log import CsvLog
from wardbook.sources.schemas import (
    EVENT_DATE_COLUMNS,
    FEEDS,
    TABLE_SCHEMAS,
    Feed,
    Schema,
    conform_to_schema,
    to_ddl,
)
from wardbook.sources.store import PROVISIONAL, Store
from wardbook.workspace import coalesce_if_small

# Values read instead of null when a streamed file is missing a column. They never occur in real data.
_MISSING_COLUMN_SENTINELS = {
    "string": "'(absent from the file)'",
    "binary": "X'00FF00FF00FF00FF'",
    "int": "-2147483647",
    "bigint": "-9223372036854775807L",
    "date": "DATE'9871-03-05'",
    "timestamp_ntz": "TIMESTAMP_NTZ'9871-03-05 00:00:00'",
}


def _is_local_file_with_schema(parquet_path: HadoopPath, schema: Schema) -> bool:
    """Check for a single local file with exactly ``schema``, which needs no schema inference job."""
    uri = urlsplit(parquet_path.uri)
    path = unquote(uri.path)
    if uri.scheme != "file" or not os.path.isfile(path):
        return False
    try:
        file_schema = from_arrow_schema(pq.read_schema(path), prefer_timestamp_ntz=True)
    except TypeError:
        return False
    return {
        field.name: field.dataType.simpleString() for field in file_schema
    } == schema


class Tables:
    """A catalog of input tables, validated against their declared schemas.

    A name resolves to the first source that exists: the DataFrame or ``Store`` passed under that
    name; the data maintained by the ingestion jobs in ``folder``; the file or folder
    ``<name>.parquet`` or ``<name>.csv`` there. Only the tables that a job reads need to exist.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        **overrides: DataFrame | Store,
    ) -> None:
        unknown_tables = sorted(overrides.keys() - TABLE_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")
        self.spark = spark
        self.folder = folder
        self._given = overrides
        self._sources = dict(overrides)

    def replacing(self, **overrides: DataFrame | Store) -> Tables:
        return Tables(self.spark, self.folder, **{**self._given, **overrides})

    def with_planned_visits(self) -> Tables:
        """Return a catalog that reads clinic visits from the planned-visit store, if it exists."""
        planned_store = "soc_visits" not in self._given and self._kept_store(
            FEEDS["soc_plan"]
        )
        return self.replacing(soc_visits=planned_store) if planned_store else self

    def read(
        self, name: str, period: Period | None = None, optional: Schema | None = None
    ) -> DataFrame:
        """Read rows with an event date in ``period`` (default: all rows, including undated ones).

        ``optional`` columns are read in addition to the declared ones, and are null if missing.
        """
        if name not in self._sources:
            self._sources[name] = self._find(name)
        source = self._sources[name]
        if isinstance(source, Store):
            months = period and {
                PROVISIONAL,
                *filter(period.touches, source.latest().folders),
            }
            source = source.read(months)
        elif isinstance(source, CsvLog):
            source = source.read(period.touches) if period else source.read()
        if optional:
            missing_columns = optional.keys() - set(source.columns)
            source = source.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        df = conform_to_schema(source, TABLE_SCHEMAS[name] | (optional or {}), name)
        return df.where(period.covers(EVENT_DATE_COLUMNS[name])) if period else df

    def opening(self, name: str) -> DataFrame | None:
        """Return an ingestion job's seed data, if any: the source table, never a job's store."""
        if name in self._given:
            return self.read(name)
        file_df = self._filed(name) if self.folder else None
        return (
            None
            if file_df is None
            else conform_to_schema(file_df, TABLE_SCHEMAS[name], name)
        )

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream existing and new files from ``<folder>/<name>.parquet``.

        A file missing a column that the job uses fails its micro-batch and remains unprocessed.
        """
        if not HadoopPath(self.spark, f"{self.folder}/{name}.parquet").exists():
            raise FileNotFoundError(f"there is no table {name} in {self.folder}")
        schema = StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name]))
        validated_columns = []
        for field in schema:
            sentinel = _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            error = F.raise_error(
                f"a file of table {name} lacks the column {field.name}"
            )
            value = F.when(F.col(field.name) == F.expr(sentinel), error).otherwise(
                F.col(field.name)
            )
            validated_columns.append(value.alias(field.name))
        reader = self.spark.readStream.schema(schema)
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        # The file stream source accepts a single file only as a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}").select(
            *validated_columns
        )

    @cached_property
    def code_maps(self) -> CodeMaps:
        return CodeMaps(coalesce_if_small(self.read("code_maps")))

    def _find(self, name: str) -> DataFrame | Store | CsvLog:
        if self.folder is None:
            raise ValueError(
                f"table {name} was not given, and there is no folder to read it from"
            )
        feed = next((feed for feed in FEEDS.values() if feed.table == name), None)
        if feed and (store := self._kept_store(feed)):
            return store
        history = state.bed_history(self.spark, self.folder)
        if name == "bed_status" and history.exists():
            return history
        file_df = self._filed(name)
        if file_df is None:
            raise FileNotFoundError(f"there is no table {name} in {self.folder}")
        return file_df

    def _filed(self, name: str) -> DataFrame | None:
        parquet_path = HadoopPath(self.spark, f"{self.folder}/{name}.parquet")
        if _is_local_file_with_schema(parquet_path, TABLE_SCHEMAS[name]):
            return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
                parquet_path.path
            )
        if parquet_path.exists():
            return self.spark.read.parquet(parquet_path.path)
        csv_path = HadoopPath(self.spark, f"{self.folder}/{name}.csv")
        return (
            read_external_csv(self.spark, csv_path.path, TABLE_SCHEMAS[name])
            if csv_path.exists()
            else None
        )

    def _kept_store(self, feed: Feed) -> Store | None:
        if self.folder is None:
            return None
        store = state.open_feed_store(
            self.spark, feed, state.store_path(self.folder, feed)
        )
        return store if store.exists() else None
