"""Lookups from the manually maintained workbook: code maps, code lists and form line items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class CodeMaps:
    """Code lookups that use left joins to scale to any size. Duplicate codes use the first entry.

    All maps for one column share a join. Spark broadcasts the lookup table while the workbook is
    small, and eliminates the join if its labels are unused.
    """

    def __init__(self, entries: DataFrame) -> None:
        self.entries = entries

    def first_entries(self) -> DataFrame:
        """Return the first entry per map and code, with its ``label`` and ``levels``."""
        first_entry = F.min_by(F.struct("label", "levels"), "entry_no").alias("first")
        grouped = self.entries.groupBy("map_name", "code").agg(first_entry)
        return grouped.select("map_name", "code", "first.*")

    def with_labels(
        self, df: DataFrame, column: str, *map_names: str, **aliased_maps: str
    ) -> DataFrame:
        """Add one label column per map by looking up the code in ``column``.

        Each column is named after its map, unless passed as ``alias=map_name``. A label is null if
        the code is null, unknown or unlabelled.
        """
        column_to_map = {name: name for name in map_names} | aliased_maps
        labels = {
            name: F.min_by(
                "label", F.when(F.col("map_name") == map_name, F.col("entry_no"))
            )
            for name, map_name in column_to_map.items()
        }
        return self._joined(df, column, list(column_to_map.values()), labels)

    def with_membership(
        self, df: DataFrame, column: str, *list_names: str
    ) -> DataFrame:
        """Add a flag named after each list: whether it contains the code in ``column``.

        The flag is false for null codes.
        """
        membership_flags = {
            name: F.bool_or(F.col("map_name") == name) for name in list_names
        }
        return self._joined(df, column, list(list_names), membership_flags).fillna(
            False, list_names
        )

    def lines(self, map_name: str) -> DataFrame:
        """Return a form's line items: each ``code`` with its ``levels``."""
        return (
            self.first_entries()
            .filter(F.col("map_name") == map_name)
            .select("code", "levels")
        )

    def _joined(
        self,
        df: DataFrame,
        column: str,
        map_names: list[str],
        agg_exprs: dict[str, Column],
    ) -> DataFrame:
        map_entries = self.entries.filter(F.col("map_name").isin(map_names))
        lookup_df = (
            map_entries.groupBy("code")
            .agg(*agg_exprs.values())
            .toDF("_code", *agg_exprs)
        )
        keyed_df = df.withColumn("_code", F.col(column)).drop(*agg_exprs)
        return keyed_df.join(lookup_df, "_code", "left").drop("_code")
