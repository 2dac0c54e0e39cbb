"""Incrementally load a feed's store from the archives in its folder.

Final files are recorded in a ledger and never reprocessed. Preliminary and malformed files are not
recorded, so every run rereads them while they are present. The ledger is committed after the data
and tracks the last completed run. If a run fails before that commit, the load can be retried
idempotently; after the commit, the run is skipped.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.filesystem import HadoopPath
from wardbook.operators.crosstab import union_by_name
from wardbook.plans.ingest import merge
from wardbook.plans.ingest.deliveries import PendingFiles
from wardbook.sources.csv_files import write_csv
from wardbook.sources.folders import list_files, restore_files
from wardbook.sources.printouts import (
    PRELIMINARY_FLAG,
    is_archive,
    normalize_prelim_flag,
)
from wardbook.sources.schemas import Feed
from wardbook.sources.state import (
    LEDGER_SCHEMA,
    open_feed_store,
    ledger_path,
    store_path,
)
from wardbook.sources.store import PROVISIONAL, Store, empty_frame
from wardbook.sources.tables import Tables
from wardbook.workspace import map_concurrently, materialize, scratch_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedStore:
    """A feed's stored rows and its ledger of processed files.

    ``opening`` is historical data used to seed the store. It is merged into the first run's write,
    avoiding a separate initial copy. With ``keep_planned``, loads do not retract planned visits.
    """

    feed: Feed
    rows: Store
    ledger: Store
    opening: DataFrame | None = None
    keep_planned: bool = False

    @classmethod
    def at(
        cls, spark: SparkSession, feed: Feed, store_dir: str, ledger_dir: str, **options
    ) -> FeedStore:
        return cls(
            feed,
            open_feed_store(spark, feed, store_dir),
            Store(spark, ledger_dir, LEDGER_SCHEMA),
            **options,
        )

    @classmethod
    def under(
        cls, spark: SparkSession, feed: Feed, state_dir: str, **options
    ) -> FeedStore:
        """Open the default paths under ``state_dir``: ``stores/<feed>`` and ``ledgers/<feed>``."""
        store_dir = store_path(state_dir, feed)
        ledger_dir = ledger_path(state_dir, feed)
        return cls.at(spark, feed, store_dir, ledger_dir, **options)

    def refresh(
        self, folder: str, flags: DataFrame, run_no: int, depth: int = 0
    ) -> None:
        """Load the files in ``folder``. Run numbers must increase; completed runs are skipped.

        ``flags`` maps each ``file_name`` to its ``prelim_flag``. A file is final only if all its
        flags are N; otherwise it is loaded as preliminary. Files in subfolders up to ``depth``
        levels deep are also loaded, and are identified by their path relative to ``folder``.
        """
        last_completed = self.finished_run()
        if last_completed is not None and run_no <= last_completed:
            log.warning(
                "%s: nothing to do, as run %d has finished",
                self.feed.name,
                last_completed,
            )
            return
        is_final = F.bool_and(normalize_prelim_flag().eqNullSafe("N")).alias("is_final")
        delivery_columns = {
            "feed": F.lit(self.feed.name),
            "run_no": F.lit(run_no),
            "prelim_flag": F.when(F.col("is_final"), "N").otherwise(PRELIMINARY_FLAG),
        }
        files = list_files(self.rows.spark, folder, missing_ok=True, depth=depth)
        flagged_files = files.join(
            flags.groupBy("file_name").agg(is_final), "file_name", "left"
        )
        self._load(flagged_files.withColumns(delivery_columns), run_no, run_no)

    def catch_up(self, deliveries: DataFrame) -> None:
        """Load all pending runs in ``deliveries`` in one batch, as if run sequentially."""
        files = deliveries.filter(self.awaits())
        first_run, last_run = files.agg(F.min("run_no"), F.max("run_no")).first()
        if first_run is not None:
            self._load(files, first_run, last_run)
        else:
            self._open()

    def awaits(self) -> Column:
        """Return a predicate matching deliveries in this feed's pending runs."""
        matches_feed = F.col("feed") == self.feed.name
        last_completed = self.finished_run()
        return (
            matches_feed
            if last_completed is None
            else matches_feed & (F.col("run_no") > last_completed)
        )

    def compact(self) -> None:
        """Deduplicate the store without retracting provisional rows.

        Only month partitions changed since the last compaction are scanned, and only those with
        duplicates are rewritten. Files in other partitions are left untouched.
        """
        if not self.rows.exists():
            self.rows.replace(
                merge.deduplicate_feed(self._stored(), self.feed), compact=True
            )
        elif changed_partitions := self.rows.changed_since("compact"):
            if PROVISIONAL in changed_partitions:
                changed_partitions |= self.rows.months_of(self.rows.read([PROVISIONAL]))
            candidate_rows = self._partitions({*changed_partitions, PROVISIONAL})
            to_rewrite = merge.find_partitions_with_duplicates(
                self.rows, candidate_rows, self.feed
            )
            log.info(
                "%s: %d months hold repeats",
                self.feed.name,
                len(to_rewrite - {PROVISIONAL}),
            )
            deduplicated = merge.deduplicate_feed(
                self._partitions(to_rewrite), self.feed
            )
            self.rows.replace(deduplicated, to_rewrite, compact=True)

    def copy_to_csv(self, csv_dir: str) -> None:
        """Write the whole store to ``<csv_dir>/<feed>.csv``, replacing the previous copy."""
        write_csv(self.rows.read(), f"{csv_dir}/{self.feed.name}.csv", replace=True)

    def finished_run(self) -> int | None:
        """Return the last completed run, resetting the ledger first if the store is missing."""
        if not self.rows.exists() and self.ledger.latest().note:
            self.ledger.replace(empty_frame(self.ledger.spark, LEDGER_SCHEMA))
        return self.ledger.latest().note.get("last_run")

    def _open(self) -> None:
        """Initialise the store from the unmodified seed rows if it does not exist."""
        if not self.rows.exists():
            self.rows.replace(self._stored())

    def _stored(self) -> DataFrame:
        stored = self.rows.read()
        if self.opening is None or self.rows.exists():
            return stored
        return stored.unionByName(self.opening, allowMissingColumns=True)

    def _partitions(self, names: set[str]) -> DataFrame:
        """Read the named partitions, flagging provisional rows so a rewrite keeps them in place."""
        provisional = self.rows.read(names & {PROVISIONAL}).withColumn(
            PROVISIONAL, F.lit(True)
        )
        return union_by_name(self.rows.read(names - {PROVISIONAL}), provisional).fillna(
            False, PROVISIONAL
        )

    def _load(self, files: DataFrame, first_run: int, last_run: int) -> None:
        processed = self.ledger.read()
        archives = files.filter(is_archive())
        unprocessed = archives.join(
            processed.select("file_name"), "file_name", "left_anti"
        )
        with scratch_folder(
            self.rows.spark, f"refresh-{self.feed.name}"
        ) as scratch_dir:
            pending = PendingFiles.parse(unprocessed, self.feed, scratch_dir)
            counts = pending.file_count, pending.broken_count
            log.info("%s: %d files pending, %d broken", self.feed.name, *counts)
            if pending.file_count:
                self._store_records(pending, first_run)
            elif self.feed.key:
                self.compact()
            else:
                self._open()

            rejected_path = f"{self.ledger.path}/rejected/through_run={last_run}"
            write_csv(pending.broken, rejected_path, replace=True)
            self.ledger.consolidate()
            self.ledger.append(pending.final, last_run=last_run)

    def _store_records(self, pending: PendingFiles, first_run: int) -> None:
        """Replace the provisional rows and append final rows that are not already stored.

        Only the first load is a full rewrite, as seed rows may have duplicates and untruncated codes.
        """
        last_seq = self._last_seq(before_run=pending.last_run)
        records = pending.records(numbered_after=last_seq)
        batch = merge.LoadBatch(self.feed, records, pending.last_run, self.keep_planned)
        if self.rows.latest().note.get("keep_planned") == self.keep_planned:
            self.rows.consolidate()
            rows = batch.additions_to(self.rows)
            partitions_to_replace = [PROVISIONAL]
        else:
            compacted_first = bool(self.feed.key) and first_run < pending.first_run
            rows = batch.merged_with(self._stored(), compacted_first)
            partitions_to_replace = None

        self.rows.replace(
            rows,
            partitions_to_replace,
            compact=True,
            keep_planned=self.keep_planned,
            run_no=pending.last_run,
            seq_before=last_seq,
            seq_after=last_seq + pending.numbers_needed,
        )

    def _last_seq(self, before_run: int) -> int:
        """Return the ``load_seq`` high-water mark before a run, so retries reuse its numbering."""
        metadata = self.rows.latest().note
        if "run_no" in metadata:
            return metadata[
                "seq_before" if metadata["run_no"] == before_run else "seq_after"
            ]
        if "load_seq" not in self.rows.schema:
            return 0
        return self._stored().agg(F.max("load_seq")).first()[0] or 0


def refresh_feeds(
    stores: Sequence[FeedStore],
    inbox: str,
    flags: DataFrame,
    run_no: int,
    csv_dir: str | None = None,
    depth: int = 0,
) -> None:
    """Refresh several feeds concurrently, each from ``<inbox>/<feed>``.

    ``flags`` has the columns ``feed``, ``file_name`` and ``prelim_flag``. If ``csv_dir`` is set,
    each refreshed store is also exported there. A missing feed folder is treated as empty, because
    object stores do not keep empty folders.
    """
    if not HadoopPath(flags.sparkSession, inbox).exists():
        raise FileNotFoundError(f"there is no inbox {inbox}")

    def refresh_store(store: FeedStore) -> None:
        name = store.feed.name
        store.refresh(
            f"{inbox}/{name}", flags.filter(F.col("feed") == name), run_no, depth
        )
        if csv_dir:
            store.copy_to_csv(csv_dir)

    map_concurrently(flags.sparkSession, refresh_store, stores)


def replay_archive(
    tables: Tables, feeds: Sequence[Feed], state_dir: str
) -> list[FeedStore]:
    """Load all pending runs from the delivery archive ``extract_files`` into the feeds' stores.

    A store that does not exist yet is seeded from its feed's table.
    """
    spark = tables.spark
    stores = [
        FeedStore.under(spark, feed, state_dir, opening=tables.opening(feed.table))
        for feed in feeds
    ]
    is_pending = reduce(operator.or_, (store.awaits() for store in stores))
    archive = tables.read("extract_files").filter(is_pending)
    with scratch_folder(spark, "inbox") as inbox:
        files = materialize(restore_files(archive, f"{inbox}/files"), inbox)
        map_concurrently(spark, lambda store: store.catch_up(files), stores)
    return stores


def override_tables_with_stores(tables: Tables, stores: Sequence[FeedStore]) -> Tables:
    """Return ``tables`` with each feed's table replaced by its store."""
    return tables.replacing(**{store.feed.table: store.rows for store in stores})
