"""Tests for how a refresh changes the ministry forms and the irregularity log.

Expected results come from running the SQL statements on the tables before and after a pure-Python
replay of the loads. All cases and doctors are synthetic.
"""

from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    to_multiset,
    connect_duckdb,
    make_rows,
    read_rows,
    write_tables,
)
from tests.stops import Stopped, stop_before_commit
from wardbook import Tables
from wardbook.catalog import QUERIES
from wardbook.period import DEFAULT_PERIOD
from wardbook.plans.ingest.form_restatement import FormFiling
from wardbook.plans.sql_statements import build_sql_statement
from wardbook.sources.schemas import FEEDS

FORM_LEVELS = {
    "form_f03_lodger_admissions": "moh_dept admit_type wish_cls adm_acmd_cat",
    "form_f03a_lodger_days": "moh_dept patient_class bed_class",
    "form_f04_referral_sources": "form_line",
    "form_f09_admissions": "moh_dept resident_type care_class",
    "form_f09_discharges": "moh_dept resident_type care_class",
    "form_f09_deaths": "moh_dept resident_type",
    "form_f10_patient_days": "moh_dept resident_type care_class",
    "form_f12_residency": "form_line",
    "form_f14_f15_operation_tables": "form specialty operation_table",
}


@pytest.fixture(scope="module")
def refreshed_dir(data_dir, tmp_path_factory):
    files = read_rows(data_dir, "extract_files")
    feeds = [
        FEEDS[name]
        for name in ("admissions", "discharges", "inflight", "surgeries", "soc")
    ]
    stores = {
        feed.table: brute_force.replay(feed, read_rows(data_dir, feed.table), files)[0]
        for feed in feeds
    }
    code_maps = read_rows(data_dir, "code_maps")
    return write_tables(
        tmp_path_factory.mktemp("refreshed"), code_maps=code_maps, **stores
    )


def read_cells(folder):
    cells, conn = Counter(), connect_duckdb(folder)
    for name, dimensions in FORM_LEVELS.items():
        form = conn.sql(build_sql_statement(name))
        projection = form.select("month", *dimensions.split(), form.columns[-1])
        for month, *key, count in projection.fetchall():
            if None not in (month, *key) and month.startswith("2021"):
                cells[name, month, *key, *[None] * (4 - len(key))] = count or 0
    return cells


def count_findings(folder):
    rows = (
        connect_duckdb(folder).sql(build_sql_statement("irregularity_check")).fetchall()
    )
    return Counter({row[:3]: row[4] for row in rows})


def test_form_is_reissued_only_for_new_changes_even_after_crash(spark, tmp_path):
    def make_tables(*procedures):
        rows = [(date(2021, month, 1), optable) for month, optable in procedures]
        surgeries = make_rows(
            "operation_date optable", *rows, adm_type="DS", sub_specialty="Eye"
        )
        return Tables(
            spark, write_tables(tmp_path / f"data {len(rows)}", surgeries=surgeries)
        )

    def count_reissued_rows():
        partition_dirs = tmp_path.glob("reissued/*/*/issue=*/month=*")
        return {
            path.parts[-2:]: len(pq.read_table(path, partitioning=None))
            for path in partition_dirs
        }

    filing = FormFiling(spark, str(tmp_path), DEFAULT_PERIOD)
    initial_procedures = [(1, "1A"), (2, "1A")]
    filing.submit(make_tables(*initial_procedures))
    updated_tables = make_tables(*initial_procedures, (2, "3B"))
    filing.submit(updated_tables)
    with stop_before_commit(0), pytest.raises(Stopped):
        filing.restate(updated_tables)
    assert (
        filing.restate(updated_tables).count()
        == filing.restate(updated_tables).count()
        == 1
    )
    # February's two cells plus its total row.
    assert count_reissued_rows() == {("issue=1", "month=2021-02"): 3}

    changes_df = filing.restate(
        make_tables(*initial_procedures, (2, "3B"), (1, "1A"))
    ).drop("report")
    assert set(to_multiset(changes_df)) == {
        ("2021-01", "F15", "Eye", "1", None, 1, 2, 1),
        ("2021-02", "F15", "Eye", "3", None, 0, 1, 1),
    }
    assert count_reissued_rows() == {
        ("issue=1", "month=2021-02"): 3,
        ("issue=2", "month=2021-01"): 2,
    }


def test_irregularity_log_tracks_changes_across_loads_even_after_crash(
    spark, data_dir, refreshed_dir, tmp_path
):
    before = count_findings(data_dir)
    after = count_findings(refreshed_dir)
    states = {(False, True): "new", (True, True): "open", (True, False): "cleared"}
    expected = Counter(
        (
            *finding,
            before[finding],
            after[finding],
            states[finding in before, finding in after],
        )
        for finding in before | after
    )
    assert {row[-1] for row in expected} == set(states.values())

    def run_query():
        return to_multiset(
            QUERIES["irregularity_log"](spark, data_dir, output_dir=str(tmp_path))
        )

    with stop_before_commit(2), pytest.raises(Stopped):
        run_query()
    assert run_query() == run_query() == expected
    cases_to_verify = pq.read_table(
        tmp_path / "cases_to_verify/period=check-2"
    ).to_pylist()
    assert set(to_multiset(cases_to_verify, ["rule", "case_no", "found"])) == set(after)


def test_finding_transitions_from_new_to_open_to_cleared_then_is_dropped(
    spark, tmp_path
):
    cases = [("1", "Fast Medicine"), ("2", "Fast Medicine"), ("3", "Chronic Medicine")]
    common_fields = {"surgeon": "Dr S", "operation_date": date(2021, 6, 1)}
    input_dir = write_tables(
        tmp_path, surgeries=make_rows("case_no sub_specialty", *cases, **common_fields)
    )

    def run_check(day, **options):
        run_date = date(2022, 1, day)
        log_dir = str(tmp_path / "log")
        return set(
            to_multiset(
                QUERIES["irregularity_check"](
                    spark, input_dir, run_date, log_dir, **options
                )
            )
        )

    finding = ("surgeon_department", "3", "Chronic Medicine")
    assert (
        run_check(1, related={})
        == run_check(1, related={})
        == {(*finding, 0, 1, "new")}
    )
    assert run_check(2, related={}) == {(*finding, 1, 1, "open")}
    assert run_check(3) == {(*finding, 1, 0, "cleared")}
    assert run_check(4) == set()
