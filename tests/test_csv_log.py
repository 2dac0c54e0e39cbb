"""Tests for long-lived append-only CSV logs: the bed history and the follow-up master list."""

import math
from datetime import date, datetime
from pathlib import PurePath
from unittest import mock

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import to_multiset, create_df, write_tables
from tests.stops import Stopped, stop_before_commit
from tests.test_report_definitions import FOLLOWUP_VISIT
from wardbook import Period, Tables
from wardbook.filesystem import HadoopPath
from wardbook.plans.ingest.bed_history import load_bed_mails, open_history
from wardbook.plans.scorecard.followup import open_master_list, update_master
from wardbook.sources.bed_mails import CURRENT_LAYOUT
from wardbook.sources.csv_log import CsvLog
from wardbook.sources.schemas import columns
from wardbook.sources.store import (
    MAX_FOLDERS_PER_MONTH,
    count_folders_to_skip_compaction,
)

LOG_SCHEMA = "number:int day:date"
JANUARY = date(2021, 1, 9)
FEBRUARY = date(2021, 2, 9)


@pytest.fixture
def log(spark, tmp_path):
    return CsvLog(spark, str(tmp_path), columns(LOG_SCHEMA), "day")


def make_log_entry(spark, number, day=FEBRUARY):
    return spark.sql(f"SELECT {number} AS number, DATE '{day}' AS day")


def numbers(df):
    return sorted(row.number for row in df.collect())


def test_compaction_bounds_folders_per_month_after_200_appends(spark, log):
    log.append(make_log_entry(spark, -1, JANUARY))
    january_files = log.read().inputFiles()
    for number in range(200):
        log.append(make_log_entry(spark, number))
    with mock.patch.object(
        HadoopPath, "matches", side_effect=AssertionError("searched the appends")
    ):
        february_df = log.read(lambda month: month == "2021-02")
    assert numbers(february_df) == list(range(200))
    assert (
        len({PurePath(path).parent for path in february_df.inputFiles()})
        <= MAX_FOLDERS_PER_MONTH
    )
    assert log.read(lambda month: month == "2021-01").inputFiles() == january_files


@pytest.mark.parametrize("finished_commits", [0, 1])
def test_crash_during_or_after_compaction_does_not_lose_or_duplicate_rows(
    spark, log, eager_consolidation, finished_commits
):
    log.append(make_log_entry(spark, 1))
    log.append(make_log_entry(spark, 2), run_no=2)
    with stop_before_commit(finished_commits), pytest.raises(Stopped):
        log.append(make_log_entry(spark, 3), run_no=3)
    assert (numbers(log.read()), log.note()) == ([1, 2], {"run_no": 2})
    log.append(make_log_entry(spark, 3), run_no=3)
    assert (numbers(log.read()), numbers(log.last_appended())) == ([1, 2, 3], [3])


@pytest.mark.parametrize("finished_commits", [0, 1])
def test_compacting_late_rows_does_not_rewrite_base_file(
    spark, log, monkeypatch, finished_commits
):
    monkeypatch.setattr("wardbook.sources.store.MAX_FOLDERS_PER_MONTH", 4)
    log.append(
        create_df(spark, LOG_SCHEMA, [(number, FEBRUARY) for number in range(-500, 0)])
    )
    (base_file,) = log.read().inputFiles()
    for number in range(3):
        log.append(make_log_entry(spark, number))
    with stop_before_commit(finished_commits), pytest.raises(Stopped):
        log.append(make_log_entry(spark, 3))
    for number in range(3, 7):
        log.append(make_log_entry(spark, number))
    files = log.read().inputFiles()
    assert base_file in files and len(files) <= 4
    assert numbers(log.read()) == list(range(-500, 7))


@pytest.mark.parametrize(
    "appends",
    [
        [1] * 10_000,
        [10**9, *[1] * 10_000],
        range(1, 10_000),
        [3**n for n in range(200, 0, -1)],
    ],
    ids=["even", "trickle", "growing", "shrinking"],
)
def test_compaction_write_amplification_is_logarithmic(appends):
    folder_sizes, rewritten_rows = [], 0
    for size in appends:
        if len(folder_sizes) == MAX_FOLDERS_PER_MONTH:
            to_compact = slice(count_folders_to_skip_compaction(folder_sizes), None)
            folder_sizes[to_compact] = [sum(folder_sizes[to_compact])]
            rewritten_rows += folder_sizes[-1]
            assert len(folder_sizes) <= MAX_FOLDERS_PER_MONTH // 2
        folder_sizes.append(size)
    assert rewritten_rows / sum(appends) <= math.log2(
        len(appends) / MAX_FOLDERS_PER_MONTH
    )


def test_legacy_append_folders_are_imported_once(spark, log, tmp_path):
    for name, number in (("added-a", 1), ("added-stopped", 9)):
        partition_dir = tmp_path / name / "log_month=2021-01"
        partition_dir.mkdir(parents=True)
        (partition_dir / "part-0.csv").write_text(f"number,day\n{number},{JANUARY}\n")
    (tmp_path / "added-a" / "_SUCCESS").touch()
    assert log.exists() and numbers(log.read()) == [1]
    log.append(make_log_entry(spark, 2))
    log.append(make_log_entry(spark, 3))
    assert numbers(log.read()) == [1, 2, 3]


def test_load_reads_only_months_with_new_or_modified_emails(spark, tmp_path):
    history = open_history(spark, str(tmp_path))
    original_read = CsvLog.read

    def load(*emails):
        rows = [
            (n, 1, "new", datetime(2021, *month_day, 8), body)
            for n, (month_day, body) in enumerate(emails)
        ]
        schema = "message_id:bigint site_id:bigint layout sent_at:timestamp_ntz body"
        with mock.patch.object(
            CsvLog, "read", autospec=True, side_effect=original_read
        ) as spy:
            appended_df = load_bed_mails(
                history, create_df(spark, schema, rows), CURRENT_LAYOUT
            )
        scanned_months = list(filter(spy.call_args.args[1], ["2021-01", "2021-02"]))
        return scanned_months, sorted(row.bis for row in appended_df.collect())

    # Synthetic emails.
    old = ((1, 5), "Ward 2 C 10 5 50%")
    blank = ((1, 6), None)
    new = ((2, 1), "Ward 2 C 20 5 25%")
    edited = ((1, 6), "Ward 2 C 11 0 0%")
    assert load(old, blank) == (["2021-01"], [10])
    assert load(old, blank, new) == (["2021-02"], [20])
    assert load(old, edited, new) == (["2021-01"], [11])
    assert load(old, edited, new) == ([], [])
    assert history.read().count() == 3


def test_emails_skewed_to_one_day_are_parsed_and_written_in_parallel(spark, tmp_path):
    # Synthetic emails: either a table between a greeting and a quoted thread, or no table.
    bodies = [
        "100% done. Ward 2 C 10 5 50% B1 4 1 25% Regards" + " > quoted" * 50,
        "Ward 2",
        None,
    ]
    rows = [(n, 1, "new", datetime(2021, 1, 5, 8), bodies[n % 3]) for n in range(600)]
    emails_df = create_df(
        spark,
        "message_id:bigint site_id:bigint layout sent_at:timestamp_ntz body",
        rows,
    )
    with mock.patch(
        "wardbook.sources.month_buckets.BUCKET_ROWS", 150 * CURRENT_LAYOUT.segments
    ):
        appended_df = load_bed_mails(
            open_history(spark, str(tmp_path)), emails_df, CURRENT_LAYOUT
        )
    expected = {(10, 0): 1, (4, 0): 1, (10, 1): 199, (4, 1): 199}
    assert to_multiset(appended_df.select("bis", "rep_index")) == expected
    rows_per_file = to_multiset(appended_df.selectExpr("input_file_name()"))
    assert len(rows_per_file) == 4 and max(rows_per_file.values()) < 150


def test_run_number_is_stored_in_followup_list_metadata(spark, tmp_path):
    months = (1, 5, 9)
    discharges = [
        {
            "load_seq": n,
            "case_no": f"{n}",
            "ext_pat_no": f"{n}",
            "disch_date": date(2021, n, 1),
        }
        | {"dept_ou": "LSCHRO"}
        for n in months
    ]
    visits = [
        FOLLOWUP_VISIT | {"ext_pat_id": f"{n}", "visit_date": date(2021, n, 9)}
        for n in months
    ]
    tables = Tables(
        spark, write_tables(tmp_path, discharges=discharges, soc_visits=visits)
    )
    master = open_master_list(spark, str(tmp_path / "master"))

    def run_update(end_month):
        update_master(master, tables, Period.of_months("01/2021", f"{end_month}/2021"))

    with mock.patch.object(
        DataFrame, "first", side_effect=AssertionError("scanned the list")
    ):
        for month in (1, 1, 5):
            run_update(month)
    legacy_csv = "case_no,ext_pat_no,disch_date,added_in_run\nold,,,40\n"
    (tmp_path / "master" / "older.csv").write_text(legacy_csv)
    run_update(9)
    master_df = master.read().select("case_no", "added_in_run")
    assert to_multiset(master_df) == {
        ("1", 1): 1,
        ("5", 2): 1,
        ("old", 40): 1,
        ("9", 41): 1,
    }
