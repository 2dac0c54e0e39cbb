"""Check that loads and compaction shuffle full rows once and skip unaffected partitions."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.helpers import arrow_table, to_multiset, make_rows, settings, written_plans
from tests.stops import Stopped, stop_before_commit
from tests.test_refresh import assert_store_matches, make_refresh_scenario
from wardbook.plans.ingest import merge
from wardbook.plans.ingest.refresh import FeedStore
from wardbook.sources import month_buckets
from wardbook.sources.month_buckets import MonthBuckets
from wardbook.sources.schemas import FEEDS

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
PLANNED_VISITS_FEED = FEEDS["soc_plan"]


def count_shuffles_per_store_write(plans):
    store_plans = (plan for path, plan in plans.items() if "/stores/" in path)
    return [len(re.findall(r"\bExchange", plan)) for plan in store_plans]


def load_in_two_steps(spark, folder, feed):
    tables, initial_rows, files = make_refresh_scenario(
        spark, folder / "data", feed, seed=11
    )
    store = FeedStore.under(spark, feed, str(folder), opening=tables.read(feed.table))
    for last_run in (2, 5):
        store.catch_up(tables.read("extract_files").filter(f"run_no <= {last_run}"))
    assert_store_matches(store, *brute_force.replay(feed, initial_rows, files))


@pytest.mark.parametrize("name", FEEDS)
def test_initial_and_incremental_loads_shuffle_once(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(merge, "MAX_BROADCAST_HASHES", -1)
    with settings(spark, NO_BROADCAST_CONF), written_plans(spark) as plans:
        load_in_two_steps(spark, tmp_path, FEEDS[name])
    assert count_shuffles_per_store_write(plans) == [1, 1]
    non_store_plans = [plan for path, plan in plans.items() if "/stores/" not in path]
    assert not any(re.search("FileScan.*case_no", plan) for plan in non_store_plans)


@pytest.mark.parametrize("name", ["soc", "ucc"])
def test_loads_above_size_thresholds_produce_same_result(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("wardbook.plans.ingest.deliveries.MAX_BROADCAST_FILES", 0)
    monkeypatch.setattr(month_buckets, "BUCKET_ROWS", 2)
    with settings(spark, NO_BROADCAST_CONF):
        load_in_two_steps(spark, tmp_path, FEEDS[name])


def test_bucketing_splits_large_month_evenly_without_splitting_small_months(
    spark, monkeypatch
):
    monkeypatch.setattr(month_buckets, "BUCKET_ROWS", 1000)
    day_expr = "if(id < 9000, DATE'2021-06-01', add_months(DATE'1965-01-01', nullif(int(id % 30), 0)))"
    df = spark.range(12_000).selectExpr("id", f"{day_expr} AS day")
    bucketed_df = MonthBuckets.measure(df, "day", ["id"]).deal(df, ["id"])
    rows_per_file = to_multiset(bucketed_df.select(F.spark_partition_id(), "day"))
    rows_per_partition = Counter(
        partition_id for partition_id, _ in rows_per_file.elements()
    )
    assert len(rows_per_partition) == 12 and max(rows_per_partition.values()) < 1150
    assert len(rows_per_file) <= 12 + 31


def test_hot_key_is_deduplicated_before_bucketing(spark, monkeypatch):
    monkeypatch.setattr(month_buckets, "BUCKET_ROWS", 500)
    visits_df = spark.range(6000).selectExpr(
        "id AS load_seq",
        "if(id % 3 = 1, 'hot', string(id)) AS case_no",
        "DATE'2021-06-01' AS visit_date",
        "'1' AS visit_no",
    )
    captured_dfs = []
    original_deal = MonthBuckets.deal
    monkeypatch.setattr(
        MonthBuckets,
        "deal",
        lambda *args: captured_dfs.append(args[1]) or original_deal(*args),
    )
    deduped_df = merge.deduplicate_feed(visits_df, PLANNED_VISITS_FEED)
    assert captured_dfs[0].count() == deduped_df.count() == 4001
    assert deduped_df.filter("case_no = 'hot'").first().load_seq == 1


def make_visits_df(store, *rows):
    records = make_rows("load_seq case_no visit_date status", *rows)
    visits_df = store.rows.spark.createDataFrame(
        arrow_table(store.rows.schema, records)
    )
    return visits_df.withColumn("provisional", merge.is_provisional(store.feed))


def test_compaction_rewrites_only_partitions_with_duplicates(spark, tmp_path):
    store = FeedStore.under(spark, PLANNED_VISITS_FEED, str(tmp_path))
    jan, feb, mar = (date(2021, month, 5) for month in (1, 2, 3))

    def read_load_seqs():
        return sorted(row.load_seq for row in store.rows.read().collect())

    unique_rows = [
        (1, "a", jan, "A"),
        (2, "a", feb, "A"),
        (3, "a", mar, "A"),
        (4, "a", None, "A"),
    ]
    store.rows.append(
        make_visits_df(store, *unique_rows, (5, "a", feb, "A"), (6, "a", None, "A"))
    )
    unaffected_files = store.rows.read(["2021-01", "2021-03"]).inputFiles()
    with stop_before_commit(0), pytest.raises(Stopped):
        store.compact()
    assert read_load_seqs() == [1, 2, 3, 4, 5, 6]

    with settings(spark, NO_BROADCAST_CONF), written_plans(spark) as plans:
        store.compact()
    assert (read_load_seqs(), count_shuffles_per_store_write(plans)) == (
        [1, 2, 3, 4],
        [1],
    )
    assert store.rows.latest().written == ["2021-02", "undated"]
    assert store.rows.read(["2021-01", "2021-03"]).inputFiles() == unaffected_files

    store.rows.append(
        make_visits_df(
            store, (7, "a", mar, "P"), (8, "b", mar, "P"), (9, "b", jan, "A")
        )
    )
    assert store.rows.changed_since("compact") == {"2021-01", "provisional"}
    store.compact()
    assert read_load_seqs() == [1, 2, 3, 4, 8, 9]
    assert store.rows.latest().written == ["2021-03", "provisional"]

    store.rows.append(make_visits_df(store, (10, "c", jan, "A")))
    store.compact()
    assert (store.rows.latest().written, store.rows.changed_since("compact")) == (
        [],
        set(),
    )


def test_initial_rows_are_compacted_in_one_shuffle(spark, tmp_path):
    tables, initial_rows, _ = make_refresh_scenario(
        spark, tmp_path / "data", FEEDS["ucc"], seed=1
    )
    store = FeedStore.under(
        spark, FEEDS["ucc"], str(tmp_path), opening=tables.read("ucc_visits")
    )
    with settings(spark, NO_BROADCAST_CONF), written_plans(spark) as plans:
        store.compact()
    assert (len(plans), count_shuffles_per_store_write(plans)) == (1, [1])
    assert to_multiset(store.rows.read()) == Counter(
        set(to_multiset(initial_rows, store.rows.schema))
    )
