"""Publish finished reports as Parquet, partitioned by period."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame

from wardbook.operators.crosstab import totals_last_order
from wardbook.workspace import map_concurrently


class _LazyReportMapping(Mapping[str, DataFrame]):
    def __init__(self, names: Sequence[str], read: Callable[[str], DataFrame]) -> None:
        self._names, self._read = names, read

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def publish(
    reports: Mapping[str, DataFrame],
    folder: str,
    stamp: str,
    split_by: Mapping[str, str] | None = None,
    order: Mapping[str, Sequence[Column]] | None = None,
) -> Mapping[str, DataFrame]:
    """Write each report to ``<folder>/<name>/period=<stamp>`` and return them, read back lazily.

    Reading ``<folder>/<name>`` returns every period published so far, with ``stamp`` in the
    ``period`` column. Republishing a period overwrites only that partition. A report named in
    ``split_by`` is further partitioned by the given column.

    Rows are sorted globally: by a report's entry in ``order``, and then by its columns from
    left to right, with totals last.
    """
    spark = next(iter(reports.values())).sparkSession

    def write_report(name: str) -> None:
        report = reports[name]
        path = f"{folder}/{name}/period={stamp}"
        partition_columns = [split_by[name]] if name in (split_by or {}) else []
        sort_keys = (order or {}).get(name, [])
        sorted_report = report.orderBy(
            *partition_columns, *sort_keys, *totals_last_order(report.columns)
        )
        writer = sorted_report.write.mode("overwrite").option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(path, partitionBy=partition_columns)

    def read_report(name: str) -> DataFrame:
        return read_published_report(reports[name], folder, name, stamp)

    map_concurrently(spark, write_report, reports)
    return _LazyReportMapping(list(reports), read_report)


def read_published_report(
    template_df: DataFrame, folder: str, name: str, stamp: str
) -> DataFrame:
    """Read one period of a published report using the schema of ``template_df``."""
    reader = template_df.sparkSession.read.schema(template_df.schema)
    return reader.parquet(f"{folder}/{name}/period={stamp}").select(
        *template_df.columns
    )
