"""Test the query plan properties required for scalability."""

import inspect
import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    arrow_table,
    to_multiset,
    physical_plan,
    settings,
    written_plans,
)
from wardbook import Tables
from wardbook.catalog import QUERIES
from wardbook.plans.scorecard import followup, patients
from wardbook.plans.waiting import consults
from wardbook.sources.schemas import TABLE_SCHEMAS
from wardbook.workspace import new_work_path

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "output_dir" not in inspect.signature(query).parameters
    or name == "access_review_matrix"
]
# These reports cross join fixed form lines with headings, or owners with categories.
CROSS_JOIN_QUERIES = """
    form_f09_admissions form_f09_discharges form_f09_deaths form_f03_lodger_admissions
    form_f03a_lodger_days form_f04_referral_sources access_review_matrix
""".split()
NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "10000",
}


@pytest.fixture
def plan_of(spark, odd_dir):
    with settings(spark, NO_BROADCAST_CONF):
        yield lambda name: physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_plan_avoids_non_scalable_operators(plan_of, name):
    plan = plan_of(name)
    for operator in ("Broadcast", "EvalPython", "FlatMapGroups"):
        assert operator not in plan
    assert plan.count("CartesianProduct") == (name in CROSS_JOIN_QUERIES)
    assert not re.search(r"Window \[.*windowspecdefinition\([^,]* (ASC|DESC) ", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    scans = re.findall(r"FileScan parquet .*", plan_of("finance_patient_days"))
    (census_scan,) = (scan for scan in scans if "inflight.parquet" in scan)
    assert "GreaterThanOrEqual(inflight_date,2021-01-01)" in census_scan
    columns = re.findall(r"(\w+):", census_scan.partition("ReadSchema: ")[2])
    assert columns == [
        "inflight_date",
        "ward",
        "dept_ou",
        "class",
        "accom_category",
        "trt_cat",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "finance_discharges",
        "clinic_attendance",
        "form_f09_admissions",
        "forecast_clinic_demand",
    ],
)
def test_sheets_and_totals_share_one_scan_and_join_only_lookups(plan_of, name):
    plan = plan_of(name)
    lookup_count = plan.count("code_maps.parquet")
    assert plan.count("FileScan") == lookup_count + 1
    assert plan.count("Join") + plan.count("CartesianProduct") == lookup_count


def test_unused_lookups_are_not_joined(plan_of):
    assert plan_of("acuity_mix").count("Join") == 1


@pytest.mark.parametrize(
    "name", ["patient_day_facts", "clinic_visit_facts", "discharge_facts"]
)
def test_fact_queries_avoid_shuffle_with_small_workbook(spark, odd_dir, name):
    plan = physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search(r"\bExchange", plan)


def test_large_workbook_is_not_coalesced_and_returns_same_rows(
    spark, odd_dir, monkeypatch
):
    expected = to_multiset(QUERIES["stay_length_by_department"](spark, odd_dir))
    monkeypatch.setattr("wardbook.workspace.ONE_PARTITION_BYTES", 0)
    report_df = QUERIES["stay_length_by_department"](spark, odd_dir)
    assert "Coalesce" not in physical_plan(report_df)
    assert to_multiset(report_df) == expected


def test_small_workbook_does_not_force_facts_into_single_partition(plan_of):
    assert "SinglePartition" not in plan_of("patient_day_facts")


@pytest.mark.parametrize(
    "name, scans",
    [
        (
            "inpatient_report_pack",
            dict(admissions=2, discharges=1, inflight=1, bed_status=1),
        ),
        ("ambulatory_report_pack", {"surgeries": 2, "soc_visits": 1, "ucc_visits": 1}),
        ("access_review_report", {"review_files": 1}),
        ("discharge_referral_checks", {"discharges": 1}),
        ("form_f42_surgery_waits", {"surgeries": 1, "surgery_bookings": 1}),
    ],
)
def test_job_reuses_feed_scans_across_aggregations(spark, odd_dir, name, scans):
    with written_plans(spark) as plans:
        QUERIES[name](spark, odd_dir)
    scan_counts = Counter(re.findall(r"/(\w+)\.parquet\]", "\n".join(plans.values())))
    assert {
        table: n for table, n in scan_counts.items() if table != "code_maps"
    } == scans


@pytest.mark.parametrize(
    "name, most_jobs", [("inpatient_report_pack", 75), ("ambulatory_report_pack", 40)]
)
def test_report_pack_runs_about_one_spark_job_per_small_report(
    spark, odd_dir, name, most_jobs
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](spark, odd_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 20 < len(sc.statusTracker().getJobIdsForGroup(name)) <= most_jobs


SKEWED_ROW_COUNT = 4000
FORCE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def hot(spark, table, unique_col, **values):
    """Build a skewed, multi-partition DataFrame whose rows differ only in ``unique_col``."""
    rows = [values | {unique_col: i} for i in range(SKEWED_ROW_COUNT)]
    return spark.createDataFrame(arrow_table(TABLE_SCHEMAS[table], rows)).repartition(8)


def make_skewed_queue_steps(spark):
    booking = {
        "visit_type": "FV",
        "service_type": "Consultation",
        "service_date": date(2021, 7, 1),
    }
    times = {"appt_time": "08:00", "wait_start_time": "08:00"}
    keys = {"ic_number": "UNREGISTERED", "queue_no": "1", "treatment_ou": "LCRHM"}
    return hot(spark, "queue_steps", "step_id", **booking, **times, **keys)


def one_hot_ticket(spark, tables):
    steps_df = make_skewed_queue_steps(spark)
    return consults.with_prior_investigation(steps_df, steps_df, tables.code_maps)


def one_hot_visit(spark, _):
    visit = {
        "visit_date": date(2021, 7, 1),
        "ext_pat_id": "UNREGISTERED",
        "trt_ou_id": "LCRHM",
    }
    return consults.match_consults_to_visits(
        make_skewed_queue_steps(spark), hot(spark, "soc_visits", "load_seq", **visit)
    )


def one_hot_patient(spark, _):
    stays_df = hot(
        spark, "discharges", "load_seq", ext_pat_no="A", disch_date=date(2021, 6, 1)
    )
    visits_df = stays_df.select(
        "ext_pat_no", F.date_add("disch_date", 9).alias("visit_date")
    )
    return followup.match_followups(stays_df, visits_df)


def one_hot_case(spark, _):
    pairs_df = spark.range(SKEWED_ROW_COUNT).selectExpr(
        "'2800' AS case_no", "string(id) AS patient_id"
    )
    return patients.link_patient_ids(pairs_df)


def one_hot_drawn_visit(spark, tables):
    visit = {
        "visit_date": date(2021, 7, 1),
        "ext_pat_id": "UNREGISTERED",
        "trt_ou_id": "LCRHM",
    }
    sample_df = consults.sample_consults(
        make_skewed_queue_steps(spark),
        tables.code_maps,
        1,
        1,
        new_work_path(spark, "x"),
    )
    return consults.build_waiting_time_lines(
        sample_df, hot(spark, "soc_visits", "load_seq", **visit)
    )


@pytest.mark.parametrize(
    "job",
    [one_hot_ticket, one_hot_visit, one_hot_drawn_visit, one_hot_patient, one_hot_case],
)
def test_skewed_join_key_is_split_across_tasks_without_row_explosion(
    spark, odd_dir, job
):
    with settings(spark, FORCE_SKEW_JOIN_CONF):
        result = job(spark, Tables(spark, odd_dir))
        assert len(result.collect()) == SKEWED_ROW_COUNT
        assert "skew=true" in physical_plan(result)
