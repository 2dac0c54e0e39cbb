"""Exact percentiles for integers with a small range, such as wait times in minutes or days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def histogram_percentiles(
    histogram: DataFrame,
    groups: Sequence[str],
    value_col: str,
    count_col: str,
    percents: Sequence[int],
) -> DataFrame:
    """Return each group's total count, maximum (``highest``) and percentiles (e.g. ``p95``).

    ``histogram`` has one row per group and value. It is mergeable and compact like a quantile
    sketch, but gives the exact nearest-rank percentile, which is always an observed value.
    """
    window = Window.partitionBy(*groups)
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum(count_col).over(window.orderBy(value_col)),
            "_all": F.sum(count_col).over(window),
        }
    )
    scaled_cumsum = F.col("_reached") * 100
    total_count = F.col("_all")
    percentiles = [
        F.min(F.when(scaled_cumsum >= total_count * percent, F.col(value_col))).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return cumulative_df.groupBy(*groups).agg(
        F.sum(count_col).alias(count_col),
        F.max(value_col).alias("highest"),
        *percentiles,
    )
