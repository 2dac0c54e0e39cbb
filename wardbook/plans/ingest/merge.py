"""Merge and deduplication rules for loading rows into a store.

A run with files to load retracts the provisional rows, appends the new rows and deduplicates.
These functions compute the result of any number of such runs in one step, so a backlog needs a
single write to the store instead of one per run.

Full rows are shuffled once, into the buckets used to write the store. Duplicates land in the same
bucket, sorted by load order, so a single pass determines which row to keep.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.inpatient_rules import PLANNED
from wardbook.operators.crosstab import union_by_name
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.sources.month_buckets import BUCKET_COLUMN, MonthBuckets
from wardbook.sources.printouts import PRELIMINARY_FLAG
from wardbook.sources.schemas import Feed
from wardbook.sources.store import PROVISIONAL, UNDATED_PARTITION, Store

# Code columns that are padded in some print-outs, and the length to truncate each to.
CODE_LENGTHS = {"postal": 6, "postal_code": 6, "disch_type": 2, "case_end_type_code": 2}

# Up to this many incoming rows, broadcast their 8-byte hashes to filter the stored rows down to
# candidate duplicates. Above it, shuffle the identity columns of all stored rows in those months.
MAX_BROADCAST_HASHES = 2_000_000


def is_provisional(feed: Feed, keep_planned: bool = False) -> Column:
    """Match rows the next load retracts: preliminary or, unless ``keep_planned``, planned visits."""
    is_preliminary = F.col("prelim_flag").eqNullSafe(PRELIMINARY_FLAG)
    if feed.key and not keep_planned:
        return is_preliminary | F.col("status").eqNullSafe(PLANNED)
    return is_preliminary


def _compute_month_buckets(rows: DataFrame, feed: Feed) -> MonthBuckets:
    return MonthBuckets.measure(rows, feed.event_date, feed.key or ["case_no"])


def _keep_first_loaded(
    rows: DataFrame, feed: Feed, buckets: MonthBuckets, *within: str
) -> DataFrame:
    """Deduplicate on the identity and ``within`` columns, keeping the first-loaded row.

    Rows without ``load_seq`` are duplicates only if identical, so any of them can be kept.
    """
    order_column = "load_seq" if "load_seq" in rows.columns else feed.event_date

    def deduplicate(rows: DataFrame, *bucket_columns: str) -> DataFrame:
        return deduplicate_by_key(
            rows, [*feed.identity, *bucket_columns, *within], order_column
        )

    return deduplicate(
        buckets.deal(buckets.thinned(rows, deduplicate), feed.identity), BUCKET_COLUMN
    )


def deduplicate_feed(rows: DataFrame, feed: Feed) -> DataFrame:
    """Keep the first-loaded row per key. If the feed has no key, drop exact duplicates."""
    return _keep_first_loaded(rows, feed, _compute_month_buckets(rows, feed))


def find_partitions_with_duplicates(
    store: Store, rows: DataFrame, feed: Feed
) -> set[str]:
    """Return the partitions of ``store`` that contain duplicates among ``rows``.

    Only a hash of each row's identity is shuffled. A hash collision causes an unnecessary rewrite
    of that month but does not affect correctness.
    """
    hash_counts = rows.groupBy(feed.event_date, F.xxhash64(*feed.identity)).agg(
        F.count("*").alias("copies"),
        F.array(F.min(PROVISIONAL), F.max(PROVISIONAL)).alias("both"),
    )
    return store.months_of(
        hash_counts.filter("copies > 1").withColumn(PROVISIONAL, F.explode("both"))
    )


@dataclass(frozen=True)
class LoadBatch:
    """A batch of ``records`` from one or more runs, ending with ``last_run``.

    Only the last run's provisional rows are retained. Earlier ones still affect deduplication:
    before being retracted, they suppress later rows with the same key in the same run.
    """

    feed: Feed
    records: DataFrame
    last_run: int
    keep_planned: bool = False

    def merged_with(
        self, stored: DataFrame, compacted_first: bool = False
    ) -> DataFrame:
        """Return the full contents of the store after merging this batch.

        ``stored`` may contain duplicates and untruncated codes. ``compacted_first`` means an earlier
        run with no files compacted the store, so stored provisional rows suppress duplicates too.
        """
        if not compacted_first:
            stored = stored.filter(~self._provisional)
        rows = self._with_cut_codes(union_by_name(stored, self.records))
        return self._survivors(rows, _compute_month_buckets(rows, self.feed))

    def additions_to(self, store: Store) -> DataFrame:
        """Return the rows to insert into a deduplicated store, replacing its provisional rows."""
        identity = self.feed.identity
        records = self._with_cut_codes(self.records)
        buckets = _compute_month_buckets(records, self.feed)
        final_rows = store.read(
            [label or UNDATED_PARTITION for label in buckets.labels]
        )
        stored_keys = final_rows.select(*identity, F.lit(True).alias("_stored"))
        if buckets.row_count <= MAX_BROADCAST_HASHES:
            hashes = records.select(F.xxhash64(*identity).alias("_hash"))
            hash_matches = F.xxhash64(*identity) == F.col("_hash")
            rows = union_by_name(
                records,
                stored_keys.join(F.broadcast(hashes), hash_matches, "left_semi"),
            )
        else:
            rows = union_by_name(records, stored_keys)
            buckets = _compute_month_buckets(rows, self.feed)
        return self._survivors(rows, buckets).filter(F.isnull("_stored"))

    @property
    def _provisional(self) -> Column:
        return is_provisional(self.feed, self.keep_planned)

    def _with_cut_codes(self, rows: DataFrame) -> DataFrame:
        code_columns = CODE_LENGTHS.keys() & self.feed.printed.keys()
        return rows.withColumns(
            {name: F.substring(name, 1, CODE_LENGTHS[name]) for name in code_columns}
        )

    def _survivors(self, rows: DataFrame, buckets: MonthBuckets) -> DataFrame:
        """Deduplicate within each run, drop retracted rows, then deduplicate across runs.

        Stored rows have a null ``run_no``, so they sort first and take precedence.
        """
        first_per_run = _keep_first_loaded(rows, self.feed, buckets, "run_no")
        retained = first_per_run.filter(
            ~self._provisional | F.col("run_no").eqNullSafe(self.last_run)
        )
        deduplicated = deduplicate_by_key(
            retained, [*self.feed.identity, BUCKET_COLUMN], "run_no", "load_seq"
        )
        return deduplicated.withColumn(PROVISIONAL, self._provisional)
