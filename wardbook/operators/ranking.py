"""Top-N, deduplication and row numbering without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.text import ColumnOrName, constant
from wardbook.operators.joins import join_summary
from wardbook.workspace import is_small, materialize


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1. Null keys compare as equal.

    Spark plans this as a ``WindowGroupLimit`` on both sides of the shuffle, so each map task emits
    at most ``limit`` rows per key regardless of skew. If the limit exceeds the threshold for that
    plan, this falls back to range-partitioned row numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= threshold:
        window = Window.partitionBy(*keys).orderBy(*order)
        numbered = df.withColumn(rank_col, F.row_number().over(window))
    else:
        numbered = add_row_numbers(df, order, rank_col, keys)
    top_rows = numbered.filter(F.col(rank_col) <= limit)
    return top_rows.withColumn(rank_col, F.col(rank_col).cast("int"))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], *order: ColumnOrName
) -> DataFrame:
    """Keep the first row per key by ``order``. Duplicates are pruned before the shuffle."""
    return top_n_per_key(df, keys, order, 1, "_position").drop("_position")


def add_row_numbers(
    df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_col: str,
    groups: Sequence[str] = (),
    folder: str | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, within ``groups`` or globally.

    A window would sort each group in a single task. A range-partitioned sort distributes even the
    largest group across tasks, and only one count per partition is collected to compute offsets.
    The sorted rows are materialized first, as sorting again could sample different range bounds.
    """
    id_exprs = {
        "_range": F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*groups, *order).withColumns(id_exprs), folder)
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_slot"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    next_rank = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_rank - min_row_id
        next_rank += row_count
    global_rank = F.col("_slot") + F.get(constant(offsets, "array<bigint>"), "_range")
    numbered = sorted_df.withColumn(rank_col, global_rank)

    if groups:
        numbered = numbered.withColumn("_group", F.struct(*groups))
        group_starts = numbered.groupBy("_group").agg(F.min(rank_col).alias("_start"))
        group_rank = F.col(rank_col) - F.col("_start") + 1
        numbered = join_summary(numbered, group_starts, ["_group"]).withColumn(
            rank_col, group_rank
        )
    return numbered.select(*df.columns, rank_col)


def add_summary_row_numbers(
    df: DataFrame,
    source_df: DataFrame,
    order: Sequence[ColumnOrName],
    rank_col: str,
    folder: str | None = None,
) -> DataFrame:
    """Like ``add_row_numbers``, for a ``df`` with at most slightly more rows than ``source_df``.

    If the source table is small, rows are numbered in a single partition with no extra Spark job.
    """
    if not is_small(source_df):
        return add_row_numbers(df, order, rank_col, folder=folder)
    sorted_df = df.coalesce(1).sortWithinPartitions(*order)
    return sorted_df.withColumn(rank_col, F.monotonically_increasing_id() + 1)
