"""Test store refreshes against a pure-Python sequential replay of the same runs."""

import itertools
import random
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force, made_up
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    create_df,
    read_rows,
    write_tables,
)
from tests.stops import Stopped, stop_before_commit
from wardbook import Period, Tables
from wardbook.plans.ingest import queries
from wardbook.plans.ingest.refresh import FeedStore, replay_archive
from wardbook.plans.sql_statements import build_sql_statement
from wardbook.sources.schemas import ACTIVITY_FEEDS, FEEDS, VISIT_FEEDS

PLANNED_VISITS_FEED = FEEDS["soc_plan"]


def assert_store_matches(store, rows, ledger):
    columns = [name for name in store.rows.schema if name != "load_seq"]
    assert to_multiset(store.rows.read().select(*columns)) == to_multiset(rows, columns)
    assert sorted(row.file_name for row in store.ledger.read().collect()) == sorted(
        ledger
    )


def make_refresh_scenario(spark, folder, feed, seed, extra_files=()):
    """Generate initial rows and five runs of files, nearly all sharing a few case numbers."""
    rng = random.Random(seed)
    initial_rows = made_up.make_random_rows(
        feed.table, 30, rng, days=made_up.DAYS[:3], cases=3
    )
    files = made_up.assign_delivery_ids(
        [*made_up.deliveries(feed, initial_rows, rng), *extra_files]
    )
    tables = Tables(
        spark, write_tables(folder, **{feed.table: initial_rows}, extract_files=files)
    )
    return tables, initial_rows, files


def test_refresh_visit_stores(spark, data_dir):
    visits = read_rows(data_dir, "soc_visits")
    files = read_rows(data_dir, "extract_files")
    expected = [
        row | {"feed": feed.name}
        for feed in VISIT_FEEDS
        for row in brute_force.replay(feed, visits, files)[0]
    ]
    result = queries.refresh_visit_stores(spark, data_dir)
    assert to_multiset(result) == to_multiset(expected, result.columns)


def test_refresh_activity_stores(spark, data_dir, tmp_path):
    result = queries.refresh_activity_stores(spark, data_dir, str(tmp_path))
    days_by_case = {}
    for feed in ACTIVITY_FEEDS:
        initial_rows = read_rows(data_dir, feed.table)
        files = read_rows(data_dir, "extract_files")
        rows, ledger = brute_force.replay(feed, initial_rows, files)
        assert_store_matches(FeedStore.under(spark, feed, str(tmp_path)), rows, ledger)
        for row in rows:
            key = (feed.name, row["case_no"], row["prelim_flag"])
            days_by_case.setdefault(key, []).append(row[feed.event_date])

    expected = set()
    for key, days in days_by_case.items():
        non_null = [day for day in days if day]
        expected.add(
            (*key, len(days), min(non_null, default=None), max(non_null, default=None))
        )
    assert set(to_multiset(result)) == expected

    parquet_file = pq.ParquetFile(next((tmp_path / "stores").rglob("*.parquet")))
    assert parquet_file.metadata.row_group(0).column(0).compression == "GZIP"


@pytest.mark.parametrize("seed", range(6))
def test_backfill_matches_sequential_runs(spark, tmp_path, seed):
    tables, initial_rows, files = make_refresh_scenario(
        spark, tmp_path / "data", PLANNED_VISITS_FEED, seed
    )
    store = FeedStore.under(
        spark, PLANNED_VISITS_FEED, str(tmp_path), opening=tables.read("soc_visits")
    )
    store.catch_up(tables.read("extract_files"))
    assert_store_matches(
        store, *brute_force.replay(PLANNED_VISITS_FEED, initial_rows, files)
    )


@pytest.mark.parametrize(
    "feed", [FEEDS["soc"], FEEDS["discharges"]], ids=lambda feed: feed.name
)
def test_incremental_refresh_from_directory(spark, tmp_path, eager_consolidation, feed):
    tables, initial_rows, files = make_refresh_scenario(
        spark, tmp_path / "data", feed, seed=11
    )
    store = FeedStore.under(spark, feed, str(tmp_path), opening=tables.read(feed.table))
    for run_no in range(1, 6):
        run_files = [file for file in files if file["run_no"] == run_no]
        inbox_dir = tmp_path / f"inbox {run_no}"
        inbox_dir.mkdir()
        for file in run_files:
            (inbox_dir / file["file_name"]).write_bytes(file["content"])
        flags = [(file["file_name"], file["prelim_flag"]) for file in run_files]
        store.refresh(
            str(inbox_dir), create_df(spark, "file_name prelim_flag", flags), run_no
        )

        delivered_files = [file for file in files if file["run_no"] <= run_no]
        assert_store_matches(
            store, *brute_force.replay(feed, initial_rows, delivered_files)
        )
        load_seqs = [row.load_seq for row in store.rows.read().collect()]
        assert len(set(load_seqs) - {None}) == len(load_seqs)


@pytest.mark.parametrize(
    "feed", [PLANNED_VISITS_FEED, FEEDS["inflight"]], ids=lambda feed: feed.name
)
def test_retry_after_failure_before_ledger_commit_appends_no_duplicates(
    spark, tmp_path, feed
):
    new_file = {
        "feed": feed.name,
        "run_no": 3,
        "file_name": "new.zip",
        "prelim_flag": "N",
    }
    new_file["content"] = made_up.zipped("Case No\n2800-new\nEnd")
    tables, initial_rows, files = make_refresh_scenario(
        spark, tmp_path / "data", feed, 4, [new_file]
    )
    store = FeedStore.under(spark, feed, str(tmp_path), opening=tables.read(feed.table))
    store.catch_up(tables.read("extract_files").filter("run_no <= 2"))
    with stop_before_commit(1), pytest.raises(Stopped):
        store.catch_up(tables.read("extract_files"))
    last_commit = store.rows.latest()
    assert last_commit.version == 2
    assert set(last_commit.written) - {"provisional"}

    store.catch_up(tables.read("extract_files"))
    assert_store_matches(store, *brute_force.replay(feed, initial_rows, files))


@pytest.mark.parametrize("finished_commits", [0, 1])
def test_restart_recovers_from_failure(spark, tmp_path, finished_commits):
    tables, initial_rows, files = make_refresh_scenario(
        spark, tmp_path / "data", PLANNED_VISITS_FEED, seed=3
    )
    store = FeedStore.under(
        spark, PLANNED_VISITS_FEED, str(tmp_path), opening=tables.read("soc_visits")
    )
    with stop_before_commit(finished_commits), pytest.raises(Stopped):
        store.catch_up(tables.read("extract_files"))
    assert store.rows.exists() == bool(finished_commits)
    assert not store.ledger.exists()

    store.catch_up(tables.read("extract_files"))
    assert_store_matches(
        store, *brute_force.replay(PLANNED_VISITS_FEED, initial_rows, files)
    )
    baseline_store = FeedStore.under(
        spark, PLANNED_VISITS_FEED, f"{tmp_path}/other", opening=store.opening
    )
    baseline_store.catch_up(tables.read("extract_files"))
    assert to_multiset(store.rows.read()) == to_multiset(baseline_store.rows.read())

    last_commit = store.rows.latest()
    store.catch_up(tables.read("extract_files"))
    assert store.rows.latest() == last_commit


class Inbox:
    """A feed's input directory of synthetic printouts built from ``(case, date, status)`` rows."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.flags = {}
        self.run_numbers = itertools.count(1)
        folder.mkdir()

    def put(self, file_name, prelim_flag, *visits):
        lines = ["Case No\tVisit Date\tStatus", *map("\t".join, visits), "End"]
        (self.folder / file_name).write_bytes(made_up.zipped("\n".join(lines)))
        self.flags[file_name] = prelim_flag

    def load_into(self, store):
        flags_df = create_df(self.spark, "file_name prelim_flag", self.flags.items())
        store.refresh(str(self.folder), flags_df, next(self.run_numbers))
        return {row.case_no: row.prelim_flag for row in store.rows.read().collect()}


def test_late_and_provisional_rows_do_not_rewrite_finalized_rows(spark, tmp_path):
    store = FeedStore.under(spark, FEEDS["soc"], str(tmp_path))
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.put("jan.zip", "N", ("28001", "5.1.2021", "A"))
    inbox.put("feb.zip", None, ("28002", "6.1.2021", "A"))
    assert inbox.load_into(store) == {"28001": "N", "28002": "Y"}
    finalized_files = set(store.rows.read(["2021-01"]).inputFiles())

    inbox.put("jan.zip", "N", ("28009", "5.1.2021", "A"))
    inbox.put("feb.zip", "n", ("28001", "5.1.2021", "A"), ("28003", "7.1.2021", "A"))
    inbox.put("mar.zip", "Y", ("28001", "5.1.2021", "A"), ("28004", "1.3.2021", "A"))
    assert inbox.load_into(store) == {"28001": "N", "28003": "N", "28004": "Y"}
    assert store.rows.read().count() == 3
    assert finalized_files < set(store.rows.read(["2021-01"]).inputFiles())
    assert [path.rpartition("=")[2] for path in store.rows.superseded()] == [
        "provisional"
    ]

    march_df = Tables(spark, str(tmp_path)).read("soc_visits", Period(date(2021, 3, 1)))
    assert [row.case_no for row in march_df.collect()] == ["28004"]
    assert len(march_df.inputFiles()) == 1


def test_rerunning_completed_run_is_idempotent(spark, tmp_path):
    store = FeedStore.under(spark, PLANNED_VISITS_FEED, str(tmp_path))
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.run_numbers = itertools.repeat(7)
    inbox.put("final.zip", "N", ("28001", "5.1.2021", "P"))
    inbox.put("preliminary.zip", "Y")
    assert inbox.load_into(store) == inbox.load_into(store) == {"28001": "N"}


def test_missing_store_triggers_full_reload(spark, tmp_path):
    inbox = Inbox(spark, tmp_path / "inbox")
    ledger_path = str(tmp_path / "ledger")
    inbox.put("jan.zip", "N", ("28001", "5.1.2021", "A"))
    inbox.load_into(
        FeedStore.at(spark, PLANNED_VISITS_FEED, str(tmp_path / "lost"), ledger_path)
    )

    rebuilt_store = FeedStore.at(
        spark, PLANNED_VISITS_FEED, str(tmp_path / "rebuilt"), ledger_path
    )
    assert inbox.load_into(rebuilt_store) == {"28001": "N"}
    assert rebuilt_store.ledger.read().count() == 1


@pytest.mark.parametrize("keep_planned", [False, True])
def test_next_load_deletes_planned_visits_unless_keep_planned(
    spark, tmp_path, keep_planned
):
    store = FeedStore.under(
        spark, PLANNED_VISITS_FEED, str(tmp_path), keep_planned=keep_planned
    )
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.put("a.zip", "N", ("28001", "5.1.2021", "P"))
    inbox.load_into(store)
    inbox.put("b.zip", "N")
    assert ("28001" in inbox.load_into(store)) == keep_planned


def test_empty_first_run_keeps_planned_row_over_attended_duplicate(spark, tmp_path):
    visit = {"case_no": "28001", "prelim_flag": "N"}
    visits = [
        visit | {"load_seq": 1, "status": "P"},
        visit | {"load_seq": 2, "status": "A"},
    ]
    delivery = {"prelim_flag": "N", "content": made_up.zipped("Case No\nEnd")}
    files = [
        delivery | {"feed": "soc", "run_no": 1, "file_name": "notes.txt"},
        delivery | {"feed": "soc", "run_no": 2, "file_name": "a.zip"},
        delivery | {"feed": "soc_plan", "run_no": 2, "file_name": "a.zip"},
    ]
    folder = write_tables(
        tmp_path, soc_visits=visits, extract_files=made_up.assign_delivery_ids(files)
    )
    stored_rows = queries.refresh_visit_stores(spark, folder).collect()
    assert [(row.feed, row.status) for row in stored_rows] == [("soc_plan", "A")]


def test_store_is_not_initialized_with_rows_from_another_feed(spark, tmp_path):
    file = {"feed": "soc", "run_no": 1, "file_name": "a.zip", "prelim_flag": "N"}
    file["content"] = made_up.zipped("Case No\n28001\nEnd")
    folder = write_tables(tmp_path, extract_files=made_up.assign_delivery_ids([file]))
    replay_archive(Tables(spark, folder), [FEEDS["soc"]], folder)
    stored_df = queries.refresh_visit_stores(spark, folder, output_dir=folder)
    assert [row.feed for row in stored_df.collect()] == ["soc"]


def test_bed_messages_load_without_existing_history(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/bed_messages.parquet", tmp_path)
    added_df = queries.load_bed_messages(spark, str(tmp_path), str(tmp_path))
    assert (
        Tables(spark, str(tmp_path)).read("bed_status").count() == added_df.count() > 0
    )


def test_compaction_is_idempotent(spark, odd_dir, tmp_path):
    first_result = to_multiset(
        queries.compact_visit_store(spark, odd_dir, str(tmp_path))
    )
    assert (
        to_multiset(queries.compact_visit_store(spark, odd_dir, str(tmp_path)))
        == first_result
    )
    assert (
        FeedStore.under(spark, PLANNED_VISITS_FEED, str(tmp_path)).rows.latest().version
        == 1
    )


def test_month_end_close_reports_from_refreshed_stores_after_failure(
    spark, odd_rows, odd_dir, tmp_path
):
    refreshed_tables = dict(odd_rows)
    for name in ("admissions", "discharges", "inflight"):
        refreshed_tables[name], _ = brute_force.replay(
            FEEDS[name], odd_rows[name], odd_rows["extract_files"]
        )
    new_bed_rows = [
        row.asDict() for row in queries.load_bed_messages(spark, odd_dir).collect()
    ]
    refreshed_tables["bed_status"] = odd_rows["bed_status"] + new_bed_rows
    refreshed_dir = write_tables(tmp_path / "refreshed", **refreshed_tables)

    state_dir = tmp_path / "state"
    with stop_before_commit(4), pytest.raises(Stopped):
        queries.month_end_close(spark, odd_dir, "12/2021", str(state_dir))
    assert not (state_dir / "reports").exists()

    summary_df = queries.month_end_close(spark, odd_dir, "12/2021", str(state_dir))
    assert_matches_sql(
        summary_df, refreshed_dir, build_sql_statement("inpatient_report_pack")
    )
