"""Colocate duplicate rows and arrange a store's files by month in a single shuffle.

Partitioning by key spreads every month across all tasks, while partitioning by month sends a large
month to one task. Instead, months get consecutive position ranges sized by row count, and the total
range is split into equal *buckets*. A row's offset within its month is the hash of its key. This
colocates duplicates, balances load across tasks, and yields no more files than buckets plus months.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label, month_start
from wardbook.functions.text import constant
from wardbook.workspace import get_parallelism

BUCKET_COLUMN = "_bucket"

# Approximate bounds on rows per bucket. Buckets shrink below the maximum to use idle cores, but
# not so far that they produce too many small files.
BUCKET_ROWS = 4_000_000
MIN_BUCKET_ROWS = 250_000

# Number of hash slots per month. Row counts per slot are used to detect key skew.
NUM_SLOTS = 1024


def _month_key(date_column: str) -> Column:
    """Return the month start in epoch days. Null dates map to 1, which is not a month start."""
    return F.coalesce(F.unix_date(month_start(date_column)), F.lit(1)).cast("long")


def _slot(date_column: str, probe: Sequence[str]) -> Column:
    return _month_key(date_column) * NUM_SLOTS + F.pmod(
        F.hash(date_column, *probe), F.lit(NUM_SLOTS)
    )


@dataclass(frozen=True)
class MonthBuckets:
    """Monthly row counts for bucketing. ``labels`` lists each month as ``yyyy-MM``, or None."""

    date_column: str
    probe: Sequence[str]
    month_rows: dict[int, int]
    labels: list[str | None]
    crowded_slots: list[int]

    @classmethod
    def measure(
        cls, rows: DataFrame, date_column: str, probe: Sequence[str] = ()
    ) -> MonthBuckets:
        """Count rows per month and detect skewed slots, scanning only the date and ``probe``.

        ``probe`` should name a few narrow columns whose values match across duplicate rows.
        Collects one row per calendar month to the driver, and at most one slot per bucket.
        """
        group_cols = [
            _month_key(date_column).alias("month"),
            _slot(date_column, probe).alias("slot"),
        ]
        slot_counts_df = rows.groupBy(*group_cols).agg(
            F.count("*").alias("n"), F.min(date_column).alias("day")
        )
        month_counts_df = slot_counts_df.groupBy("month").agg(
            F.sum("n").alias("n"),
            month_label(F.min("day")).alias("label"),
            F.collect_list(F.struct("slot", "n")).alias("slots"),
        )
        skewed_slots = F.filter(
            "slots", lambda slot: slot.n > F.col("n") / NUM_SLOTS + BUCKET_ROWS
        )
        month_stats = sorted(
            month_counts_df.withColumn("slots", skewed_slots["slot"]).collect()
        )
        return cls(
            date_column,
            probe,
            {month.month: month.n for month in month_stats},
            [month.label for month in month_stats],
            [slot for month in month_stats for slot in month.slots],
        )

    @classmethod
    def of_sizes(cls, date_column: str, sizes: Mapping[str, int]) -> MonthBuckets:
        """Build from known row counts keyed by ``yyyy-MM``, without a scan. Assumes no hot keys."""
        labels, epoch = sorted(sizes), date(1970, 1, 1)
        month_rows = {
            (date.fromisoformat(f"{label}-01") - epoch).days: sizes[label]
            for label in labels
        }
        return cls(date_column, (), month_rows, labels, [])

    @property
    def row_count(self) -> int:
        return sum(self.month_rows.values())

    def thinned(
        self, rows: DataFrame, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``deduplicate`` only to skewed slots, where a hot key could overfill its bucket."""
        if not self.crowded_slots:
            return rows
        is_skewed = _slot(self.date_column, self.probe).isin(self.crowded_slots)
        return rows.filter(~is_skewed).unionByName(deduplicate(rows.filter(is_skewed)))

    def deal(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition to one partition per bucket, colocating rows with the same ``key`` and date.

        No further shuffle is needed to group by any columns that include ``BUCKET_COLUMN``, or to
        write to a store.
        """
        total_rows = max(self.row_count, 1)
        max_useful_buckets = max(len(self.month_rows), total_rows // MIN_BUCKET_ROWS)
        num_buckets = max(
            -(-total_rows // BUCKET_ROWS),
            min(max_useful_buckets, get_parallelism(rows.sparkSession)),
        )

        def lookup_by_month(values: list[int]) -> Column:
            return F.get(constant(values, "array<bigint>"), "_index")

        # Index 0 is the fallback for months missing from month_rows.
        month_sizes = list(self.month_rows.values())
        month_offsets = [0, 0, *itertools.accumulate(month_sizes)]
        month_keys = constant(list(self.month_rows), "array<bigint>")
        month_index = F.array_position(month_keys, _month_key(self.date_column)).cast(
            "int"
        )
        position = lookup_by_month(month_offsets) + F.pmod(
            F.xxhash64(*key), lookup_by_month([total_rows, *month_sizes])
        )
        bucket_id = F.floor(position / -(-total_rows // num_buckets)).cast("int")
        bucketed_df = (
            rows.withColumn("_index", month_index)
            .withColumn(BUCKET_COLUMN, bucket_id)
            .drop("_index")
        )
        return bucketed_df.repartitionById(num_buckets, BUCKET_COLUMN)
