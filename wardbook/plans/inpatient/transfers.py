"""Ward transfer history for each stay, derived from the nightly census."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def build_ward_spells(census: DataFrame) -> DataFrame:
    """Return one row per ward spell (a run of consecutive nights in the same ward).

    ``from_ward`` and ``to_ward`` hold the wards on the nights directly before and after the spell.

    The census is first deduplicated to one row per case and night, keeping the alphabetically
    first ward, so each window partition holds at most one row per calendar day.
    """
    valid_census = census.dropna(subset=["inflight_date", "ward"])
    grouped_nights = valid_census.groupBy(
        "case_no", F.col("inflight_date").alias("night")
    )
    case_window = Window.partitionBy("case_no").orderBy("night")
    adjacent_ward_cols = {
        name: F.when(
            F.lag("night", offset).over(case_window) == F.date_sub("night", offset),
            F.lag("ward", offset).over(case_window),
        )
        for name, offset in (("from_ward", 1), ("to_ward", -1))
    }
    is_spell_start = ~F.col("from_ward").eqNullSafe(F.col("ward"))
    return (
        grouped_nights.agg(F.min("ward").alias("ward"))
        .withColumns(adjacent_ward_cols)
        .withColumn(
            "spell_no", F.count_if(is_spell_start).over(case_window).cast("int")
        )
        .groupBy("case_no", "spell_no", "ward")
        .agg(
            F.min("night").alias("first_night"),
            F.max("night").alias("last_night"),
            F.count("*").cast("int").alias("nights"),
            F.min_by("from_ward", "night").alias("from_ward"),
            F.max_by("to_ward", "night").alias("to_ward"),
        )
    )
