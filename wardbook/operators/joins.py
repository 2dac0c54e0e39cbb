"""Join detail rows to aggregates computed on the same keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df`` to a summary with one row per key, letting Spark split skewed keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle. The summary is already partitioned by its keys and would not be shuffled, leaving a hot
    key in one task. Adding the keys' hash as a join key forces a shuffle without changing matches.
    """
    key_hash = F.xxhash64(*keys)
    left = df.withColumn("_hash", key_hash)
    right = summary.withColumn("_hash", key_hash)
    return left.join(right, ["_hash", *keys], how).drop("_hash")
