"""Test parallel, paginated file listing for mounted and remote inboxes."""

import pytest
from pyspark.sql import functions as F

from tests import made_up
from tests.helpers import to_multiset, create_df
from wardbook.plans.ingest.refresh import FeedStore
from wardbook.sources import file_tasks
from wardbook.sources.folders import list_files
from wardbook.sources.schemas import FEEDS

NESTED_PATHS = [f"day {day}/é%{number}.zip" for day in range(12) for number in range(5)]


@pytest.fixture
def inbox(tmp_path):
    for name in [
        *NESTED_PATHS,
        "top.zip",
        ".upload",
        ".hidden/a.zip",
        "day 1/deeper/a.zip",
    ]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "empty").mkdir()
    return tmp_path


def collect_file_names(files_df):
    return sorted(row.file_name for row in files_df.collect())


def test_subdirectories_are_listed_by_multiple_tasks(spark, inbox):
    files_df = list_files(spark, str(inbox), depth=1).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_file_names(files_df) == sorted([*NESTED_PATHS, "top.zip"])
    assert len({row.task for row in files_df.collect()}) >= 6
    assert collect_file_names(list_files(spark, str(inbox))) == ["top.zip"]
    assert (
        collect_file_names(
            list_files(spark, f"{inbox}/absent", missing_ok=True, depth=1)
        )
        == []
    )


def test_remote_inbox_listing_is_paginated(spark, inbox, monkeypatch):
    # A ViewFs mount table exposes a local directory at a URI only Spark's connectors can read.
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.far.link./inbox", inbox.as_uri()
    )
    monkeypatch.setattr(file_tasks, "FILES_PER_PAGE", 4)
    files_df = list_files(spark, "viewfs://far/inbox", depth=2)
    assert collect_file_names(files_df) == sorted(
        [*NESTED_PATHS, "top.zip", "day 1/deeper/a.zip"]
    )
    assert max(to_multiset(files_df.select(F.input_file_name())).values()) == 4
    assert ("viewfs://far/inbox/day%200/%C3%A9%250.zip",) in to_multiset(
        files_df.select("uri")
    )
    assert (
        collect_file_names(
            list_files(spark, "viewfs://far/inbox/absent", missing_ok=True)
        )
        == []
    )


def test_listing_pages_are_fetched_lazily():
    entries = ((f"{number}.zip", False) for number in range(10**9))
    page = next(
        file_tasks.iter_listing_pages({"file_name": "", "uri": "far:"}, entries)
    )
    assert next(entries) == (f"{len(page)}.zip", False)


def test_same_named_files_in_different_subdirectories_are_separate_deliveries(
    spark, tmp_path
):
    for day in "12":
        (tmp_path / "inbox" / day).mkdir(parents=True)
        # Write a synthetic printout.
        (tmp_path / "inbox" / day / "a.zip").write_bytes(
            made_up.zipped(f"Case No\n2800{day}\nEnd")
        )
    store = FeedStore.under(spark, FEEDS["ucc"], str(tmp_path))
    flags_df = create_df(spark, "file_name prelim_flag", [("1/a.zip", "N")])
    store.refresh(str(tmp_path / "inbox"), flags_df, 1, depth=1)
    assert set(to_multiset(store.rows.read()["case_no", "prelim_flag"])) == {
        ("28001", "N"),
        ("28002", "Y"),
    }
    assert collect_file_names(store.ledger.read()) == ["1/a.zip"]
