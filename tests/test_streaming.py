"""Check that streams match batch results regardless of arrival order, batching or restarts."""

import random
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, made_up
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    to_multiset,
    index_by_key,
    read_rows,
)
from tests.stops import stop_before_commit
from wardbook import Tables
from wardbook.plans.sql_statements import build_sql_statement
from wardbook.sources.schemas import FEEDS, TABLE_SCHEMAS
from wardbook.streaming import queries
from wardbook.streaming.followup_matches import FollowupMatches
from wardbook.streaming.ward_census import WardCensus


def write_input_part(folder, table, rows, part):
    path = folder / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(TABLE_SCHEMAS[table], rows), path / ".upload")
    (path / ".upload").rename(path / f"part-{part}.parquet")


def run_stream_with_restarts(spark, tmp_path, query, rows_by_table, tables):
    """Stream shuffled rows in three parts, injecting failures before the first and second commits."""
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    shuffled = {
        table: random.Random(5).sample(rows_by_table[table], len(rows_by_table[table]))
        for table in tables
    }
    write_input_part(input_dir, "code_maps", rows_by_table["code_maps"], 0)
    for part, commits_before_failure in enumerate([0, 1, None]):
        for table in tables:
            write_input_part(input_dir, table, shuffled[table][part::3], part)
        if commits_before_failure is not None:
            expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
            with stop_before_commit(commits_before_failure), expect_failure:
                query(spark, str(input_dir), output_dir)
        result = query(spark, str(input_dir), output_dir)
    assert to_multiset(query(spark, str(input_dir), output_dir)) == to_multiset(result)
    return result


@pytest.mark.usefixtures("eager_consolidation")
@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (queries.stream_ward_census, ["inflight"]),
        (queries.stream_clinic_attendance, ["soc_visits"]),
        (queries.stream_bed_counts, ["bed_messages"]),
        (queries.stream_followup_matches, ["discharges", "soc_visits"]),
    ],
)
def test_stream_handles_out_of_order_input_and_restarts(
    spark, odd_rows, odd_dir, tmp_path, query, tables
):
    result = run_stream_with_restarts(spark, tmp_path, query, odd_rows, tables)
    assert_matches_sql(result, odd_dir, build_sql_statement(query.__name__))


def test_visit_is_retracted_when_earlier_record_arrives_late(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    visit = {"case_no": "28001", "visit_date": date(2021, 6, 1), "visit_type": "FV"}
    write_input_part(input_dir, "code_maps", [], 0)
    for load_seq, status, expected in [
        (5, "A", [1]),
        (9, "P", [1]),
        (3, "P", []),
        (1, "A", [1]),
    ]:
        write_input_part(
            input_dir,
            "soc_visits",
            [visit | {"load_seq": load_seq, "status": status}],
            load_seq,
        )
        rows = queries.stream_clinic_attendance(
            spark, str(input_dir), output_dir
        ).collect()
        assert [row.visits for row in rows] == expected


def test_running_stream_updates_output_after_each_micro_batch(
    spark, odd_rows, odd_dir, tmp_path
):
    input_dir = tmp_path / "inbox"
    census_rows = odd_rows["inflight"]
    write_input_part(input_dir, "inflight", [], 0)
    census = WardCensus(spark, str(tmp_path / "live"))
    stream = Tables(spark, str(input_dir)).stream("inflight", max_files_per_batch=1)
    streaming_query = census.start(stream, every="100 milliseconds")
    try:
        for part, (start, end) in enumerate([(0, 200), (200, None)], 1):
            write_input_part(input_dir, "inflight", census_rows[start:end], part)
            streaming_query.processAllAvailable()
            expected_rows = [
                row for row in census_rows[:end] if row["ward"] and row["inflight_date"]
            ]
            assert sum(row.census_rows for row in census.read().collect()) == len(
                expected_rows
            )
    finally:
        streaming_query.stop()
    assert_matches_sql(
        census.read(), odd_dir, build_sql_statement("stream_ward_census")
    )


def get_effective_records(files):
    for versions in brute_force.get_valid_versions(files).values():
        file = next(
            (file for file in versions if file["prelim_flag"] != "Y"), versions[-1]
        )
        for line_no, record in file["records"].items():
            event_date = record[FEEDS[file["feed"]].event_date]
            yield file | record | {"line_no": line_no, "event_date": event_date}


def test_extract_ingest(spark, sample_dir):
    result = queries.stream_extract_ingest(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        get_effective_records(read_rows(sample_dir, "extract_files")), result.columns
    )


def test_extract_ingest_handles_out_of_order_input_and_restarts(
    spark, odd_rows, tmp_path
):
    files = odd_rows["extract_files"]
    result = run_stream_with_restarts(
        spark, tmp_path, queries.stream_extract_ingest, odd_rows, ["extract_files"]
    )
    assert to_multiset(result) == to_multiset(
        get_effective_records(files), result.columns
    )

    columns = ["feed", "file_name", "problem"]
    rejected_df = spark.read.csv(
        str(tmp_path / "live" / "broken_files"), header=True
    ).select(*columns)
    assert to_multiset(rejected_df) == to_multiset(
        (file for file in brute_force.parse_archives(files) if file["problem"]), columns
    )


def test_higher_precedence_version_replaces_superseded_rows(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    deliveries = [
        (2, "y", 2),
        (1, "Y", 2),
        (3, "Y", 3),
        (6, "N", 6),
        (7, "Y", 6),
        (5, "n", 5),
    ]
    for run_no, prelim_flag, expected_run_no in deliveries:
        # Synthetic extract with one record whose month equals the run number and one undated record.
        extract_text = f"Case No\tVisit Date\n28001\t1.{run_no}.2021\n28002\nEnd"
        file = {
            "delivery_id": run_no,
            "feed": "ucc",
            "run_no": run_no,
            "file_name": "a.zip",
        }
        file |= {"prelim_flag": prelim_flag, "content": made_up.zipped(extract_text)}
        write_input_part(input_dir, "extract_files", [file], run_no)
        stored_rows = queries.stream_extract_ingest(
            spark, str(input_dir), output_dir
        ).collect()
        assert [row.run_no for row in stored_rows] == [expected_run_no] * 2


def test_late_arriving_rows_match_at_maximum_followup_gap(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    discharge = {"dept_ou": "LSCHRO", "disch_date": date(2020, 10, 31)}
    visit = {
        "visit_type": "RV",
        "sub_specialty_id": "LSCHRO",
        "referral_hospital": "Intra-Dept referral Ward",
        "attn_phy": "Dr Made-up",
        "visit_date": date(2021, 2, 27),
    }
    discharges = {key: discharge | {"case_no": key, "ext_pat_no": key} for key in "ab"}
    visits = {key: visit | {"ext_pat_id": key} for key in "ab"}

    def run_and_get_gaps():
        matches_df = queries.stream_followup_matches(spark, str(input_dir), output_dir)
        return {
            case: row.gap_days
            for case, row in index_by_key(matches_df, "case_no").items()
        }

    write_input_part(input_dir, "discharges", [discharges["a"]], 0)
    write_input_part(input_dir, "soc_visits", [visits["b"]], 0)
    assert run_and_get_gaps() == {}
    write_input_part(input_dir, "discharges", [discharges["b"]], 1)
    assert run_and_get_gaps() == {"b": 119}
    write_input_part(input_dir, "soc_visits", [visits["a"]], 1)
    assert run_and_get_gaps() == {"a": 119, "b": 119}
    assert FollowupMatches(spark, output_dir).matches.latest().written == ["2020-10"]
    write_input_part(
        input_dir, "soc_visits", [visits["a"] | {"visit_date": date(2020, 11, 2)}], 2
    )
    assert run_and_get_gaps() == {"a": 2, "b": 119}
