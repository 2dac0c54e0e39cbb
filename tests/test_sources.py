"""Tests for source tables, code maps, stores, CSV I/O and the work directory."""

import csv
import itertools
import os
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests import made_up
from tests.helpers import arrow_table, to_multiset, create_df, settings
from tests.stops import Stopped, stop_before_commit
from wardbook import Tables
from wardbook.filesystem import HadoopPath
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.csv_files import export_csv, read_external_csv, write_csv
from wardbook.sources.csv_log import CsvLog
from wardbook.sources.reports import publish
from wardbook.sources.schemas import TABLE_SCHEMAS, VISIT_FEEDS, columns
from wardbook.sources.state import open_feed_store, store_path
from wardbook.sources.store import Store
from wardbook.workspace import new_work_path, scratch_folder

DATED_SCHEMA = "name day:date"
JANUARY = date(2021, 1, 9)
FEBRUARY = date(2021, 2, 9)


def test_missing_column_raises(spark, odd_dir):
    census_df = Tables(spark, odd_dir).read("inflight").drop("ward", "bed")
    with pytest.raises(ValueError, match="inflight lacks the columns bed, ward"):
        Tables(spark, inflight=census_df).read("inflight")


def test_missing_table_raises_for_batch_and_streaming_reads(spark, tmp_path):
    tables = Tables(spark, str(tmp_path))
    for read in (tables.read, tables.stream):
        with pytest.raises(FileNotFoundError, match="no table inflight"):
            read("inflight")


def test_reports_read_attended_store_and_followups_read_planned_store(
    spark, odd_dir, tmp_path
):
    visit_df = Tables(spark, odd_dir).read("soc_visits").limit(1)
    for feed in VISIT_FEEDS:
        tagged_df = visit_df.withColumns(
            dict.fromkeys(["comments", "source_file"], F.lit(feed.name))
        )
        open_feed_store(spark, feed, store_path(str(tmp_path), feed)).replace(tagged_df)

    tables = Tables(spark, str(tmp_path))
    assert tables.read("soc_visits").first().comments == "soc"
    assert (
        tables.with_planned_visits().read("soc_visits").first().comments == "soc_plan"
    )


def test_columns_are_resolved_by_name_and_cast_to_schema(spark):
    schema = "exclusion_reason extra booking_date case_no:int booking_id"
    input_df = create_df(spark, schema, [(None, "", "2021-01-09", 7, "1")])
    bookings_df = Tables(spark, surgery_bookings=input_df).read("surgery_bookings")
    assert bookings_df.first().asDict() == {
        "booking_id": 1,
        "case_no": "7",
        "booking_date": JANUARY,
        "exclusion_reason": None,
    }


def test_manually_maintained_table_loads_from_csv(spark, tmp_path):
    lines = [
        "entry_no,map_name,code,label,levels",
        "1,f12_line,L1,,Resident|New",
        "2,m, a,b ,",
    ]
    (tmp_path / "code_maps.csv").write_text("\r\n".join(lines), newline="")
    assert Tables(spark, str(tmp_path)).read("code_maps").collect() == [
        (1, "f12_line", "L1", None, ["Resident", "New"]),
        (2, "m", " a", "b ", None),
    ]


def test_lookups_use_first_entry_for_duplicate_codes(spark):
    entries = made_up.make_code_map_rows(
        ("m", "a", "first"),
        ("m", "a", "second"),
        ("m", "b", None),
        ("m", "b", "late"),
        ("form", "L1", ["x", "y"]),
        ("form", "L1", ["z"]),
    )
    maps = CodeMaps(
        spark.createDataFrame(arrow_table(TABLE_SCHEMAS["code_maps"], entries[::-1]))
    )
    codes_df = create_df(spark, "code", [("a",), ("b",), ("A",), (None,)])
    result = maps.with_membership(
        maps.with_labels(codes_df, "code", label="m"), "code", "m", "absent"
    )
    assert set(to_multiset(result)) == {
        ("a", "first", True, False),
        ("b", None, True, False),
        ("A", None, False, False),
        (None, None, False, False),
    }
    assert maps.lines("form").collect() == [("L1", ["x", "y"])]
    assert maps.lines("absent").collect() == []


def test_store_can_overwrite_month_partitions_from_its_own_data(spark, tmp_path):
    store = Store(spark, str(tmp_path), columns(DATED_SCHEMA), "day")
    assert (store.exists(), store.read().count()) == (False, 0)
    store.replace(
        create_df(
            spark,
            DATED_SCHEMA,
            [("a", JANUARY), ("b", FEBRUARY), ("c", None), ("d", None)],
        )
    )
    snapshot_df = store.read()

    months = ["2021-02", "undated"]
    store.replace(store.read(months).filter("name = 'c'"), months)
    assert set(to_multiset(store.read())) == {("a", JANUARY), ("c", None)}
    assert snapshot_df.count() == 4
    assert [path.rpartition("=")[2] for path in store.superseded()] == months


def test_appends_accumulate_and_only_fragmented_partitions_are_consolidated(
    spark, tmp_path, eager_consolidation
):
    store = Store(spark, str(tmp_path), columns(DATED_SCHEMA), "day")
    store.append(create_df(spark, DATED_SCHEMA, [("a", JANUARY), ("b", FEBRUARY)]))
    store.append(create_df(spark, DATED_SCHEMA, [("a", JANUARY)]), run_no=2)
    store.consolidate()
    assert to_multiset(store.read()) == {("a", JANUARY): 2, ("b", FEBRUARY): 1}
    assert (store.latest().written, store.latest().note) == (["2021-01"], {"run_no": 2})
    assert len(store.read().inputFiles()) == 2


def test_interrupted_write_leaves_store_unchanged(spark, tmp_path):
    store = Store(spark, str(tmp_path), columns(DATED_SCHEMA), "day")
    store.replace(create_df(spark, DATED_SCHEMA, [("a", JANUARY)]))
    new_df = create_df(spark, DATED_SCHEMA, [("b", FEBRUARY)])
    with stop_before_commit(0), pytest.raises(Stopped):
        store.replace(new_df)
    with stop_before_commit(0), pytest.raises(Stopped):
        store.append(new_df)
    assert set(to_multiset(store.read())) == {("a", JANUARY)}


def test_two_jobs_cannot_commit_the_same_version(spark, tmp_path):
    commit_path = HadoopPath(spark, str(tmp_path / "1.json"))
    commit_path.create_text("mine é")
    with pytest.raises(FileExistsError):
        commit_path.create_text("theirs")
    assert commit_path.read_text() == "mine é"


def test_csv_round_trip_is_exact(spark, tmp_path):
    # Synthetic strings covering quoting, escaping and encoding edge cases.
    chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "\0",
        "#",
        "\x85",
        "\ufeff",
        "é",
        "",
    ]
    texts = sorted({"".join(parts) for parts in itertools.product(chars, repeat=3)})
    rows = [
        (value, number, value)
        for number, value in enumerate([*texts, None, "null", "\\N"])
    ]
    input_df = create_df(spark, "first number:int last", rows)
    assert to_multiset(export_csv(input_df, str(tmp_path / "export"))) == to_multiset(
        input_df
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        export_csv(input_df, str(tmp_path / "export"))

    stdlib_values = []
    for path in tmp_path.glob("export/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_values += [row["last"] for row in csv.DictReader(file)]
    assert sorted(stdlib_values) == sorted(value or "" for value, _, _ in rows)


def test_array_round_trips_through_single_csv_field(spark, tmp_path):
    reasons = ["arrival", "custody"]
    path = str(tmp_path / "lists")
    write_csv(spark.range(1).select(F.lit(reasons).alias("reasons")), path)
    assert read_external_csv(
        spark, path, columns("reasons:array<string>")
    ).collect() == [(reasons,)]


def test_csv_log_reads_only_legacy_files_and_committed_appends(spark, tmp_path):
    log = CsvLog(spark, str(tmp_path / "log"), columns(DATED_SCHEMA))
    assert (log.exists(), log.read().count()) == (False, 0)
    log.append(create_df(spark, DATED_SCHEMA, [("appended", JANUARY)]))
    (tmp_path / "log" / "older.csv").write_bytes(
        b"name,day\r\nolder,2021-02-09\r\n,\r\n"
    )
    (tmp_path / "log" / "added-stopped").mkdir()
    (tmp_path / "log" / "added-stopped" / "part-0.csv").write_text("name,day\nhalf,\n")
    assert set(to_multiset(log.read())) == {
        ("appended", JANUARY),
        ("older", FEBRUARY),
        (None, None),
    }


def test_csv_header_mismatch_raises(spark, tmp_path):
    (tmp_path / "older.csv").write_text("ward,day\nLW2,2021-02-09\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        CsvLog(spark, str(tmp_path), columns(DATED_SCHEMA)).read().collect()


def test_republishing_overwrites_only_target_period(spark, tmp_path):
    def publish_names(period, *names):
        report = create_df(spark, DATED_SCHEMA, [(name, JANUARY) for name in names])
        publish({"list": report}, str(tmp_path), period, split_by={"list": "name"})

    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        publish_names("2021-01", "kept")
        publish_names("2021-02", "stale")
        publish_names("2021-02", "fresh")
    published_df = spark.read.parquet(str(tmp_path / "list")).select("period", "name")
    assert set(to_multiset(published_df)) == {("2021-01", "kept"), ("2021-02", "fresh")}


def test_scratch_folder_is_created_in_checkpoint_dir_and_cleaned_up(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    with scratch_folder(spark, "test") as scratch_dir:
        assert os.path.dirname(scratch_dir) == checkpoint_dir
        assert os.path.isdir(scratch_dir)
    assert os.path.isdir(checkpoint_dir)
    assert not os.path.exists(scratch_dir)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(SimpleNamespace(sparkContext=context, conf={}), "test")
