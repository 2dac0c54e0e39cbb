"""Exact-size uniform sampling without replacement.

Rows are selected in the order of a seeded hash of their unique key. The sample therefore depends
only on the keys and the seed, not on partitioning, and is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.operators.ranking import top_n_per_key

_MIN_HASH = -(2**63)
_HASH_SPACE_SIZE = 2**64


def _sampling_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), key)


def sample_rows(df: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample ``size`` rows, or return all rows if there are fewer.

    A plain top-N would send ``size`` rows from every task to a single partition. Instead, rank only
    the hash range expected to hold twice the sample size, widening it in the rare case that it
    contains too few rows.
    """
    key_hash = _sampling_hash(key, seed)
    total_count = df.count()
    expected_count = 2 * size + 1
    while expected_count < total_count:
        candidates = df.filter(
            key_hash < _MIN_HASH + _HASH_SPACE_SIZE * expected_count // total_count
        )
        if candidates.count() >= size:
            return candidates.orderBy(key_hash, key).limit(size)
        expected_count *= 2
    return df.orderBy(key_hash, key).limit(size)


def sample_per_group(
    df: DataFrame, groups: Sequence[str], size: int, key: str, seed: int, rank_col: str
) -> DataFrame:
    """Sample up to ``size`` rows per group, numbered in sampling order."""
    return top_n_per_key(df, groups, [_sampling_hash(key, seed), key], size, rank_col)
