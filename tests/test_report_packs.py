"""Tests for the reports published by the monthly jobs."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows, connect_duckdb
from wardbook.catalog import QUERIES
from wardbook.plans.sql_statements import build_sql_statement


def sheets(prefix, query, names, condition="true"):
    return {
        f"{prefix}{name}": (query, f"sheet = '{name}' AND {condition}")
        for name in names.split()
    }


# Maps each published table to its reference SQL statement and the filter that selects its rows.
INPATIENT_REPORTS = {
    **sheets("admissions_", "admissions_by_ward_and_payer", "ward paying"),
    **sheets(
        "discharges_", "discharges_by_ward_and_outcome", "ward within_24h outcome"
    ),
    **sheets(
        "finance_discharges_", "finance_discharges", "dept class resident care referral"
    ),
    **sheets("finance_patient_days_", "finance_patient_days", "dept class care"),
    **sheets("bed_days_", "beds_in_service", "class ward"),
    **sheets("average_beds_", "beds_in_service", "class ward", "month IS NOT NULL"),
    **sheets("stay_length_", "stay_length_by_department", "dept class"),
    **sheets("daily_", "daily_ward_activity", "discharges census"),
    "admissions_admit_type": ("admissions_by_admit_type", "true"),
    "patient_days_ward": ("patient_days_by_ward_wide", "true"),
    "acuity_patient_days": ("acuity_mix", "true"),
    "acuity_share": ("acuity_mix", "true"),
    "acuity_stay_length": ("acuity_mix", "alos IS NOT NULL"),
    "acuity_dept_patient_days": ("acuity_by_department", "true"),
    "acuity_dept_share": ("acuity_by_department", "true"),
    "acuity_dept_stay_length": ("acuity_by_department", "acuity || month IS NOT NULL"),
    "stay_length_ward": ("stay_length_by_ward", "true"),
    "occupancy_ward": ("occupancy_by_ward", "true"),
    "occupancy_class": ("occupancy_by_class", "true"),
    "form_f09_admissions": ("form_f09_admissions", "true"),
    "form_f09_discharges": ("form_f09_discharges", "true"),
    "form_f09_deaths": ("form_f09_deaths", "true"),
    "form_f10_patient_days": ("form_f10_patient_days", "true"),
    "form_f03_lodger_admissions": ("form_f03_lodger_admissions", "true"),
    "form_f03a_lodger_days": ("form_f03a_lodger_days", "true"),
}
AMBULATORY_REPORTS = {
    "activity/day_surgery_procedures": ("day_surgery_volume", "true"),
    "activity/day_surgery_episodes": ("day_surgery_volume", "true"),
    "activity/theatre_minutes": ("theatre_minutes", "true"),
    "activity/inpatient_operation_tables": (
        "form_f14_f15_operation_tables",
        "form = 'F14'",
    ),
    "activity/day_operation_tables": ("form_f14_f15_operation_tables", "form = 'F15'"),
    "activity/clinic_attendance": ("clinic_attendance", "sheet = 'dept'"),
    "activity/clinic_referral_groups": ("clinic_referral_groups", "true"),
    "activity/clinic_residency": ("clinic_residency", "true"),
    "activity/clinic_demographics": ("clinic_demographics", "true"),
    "activity/clinic_referral_detail": ("clinic_referral_detail", "true"),
    **sheets(
        "activity/urgent_care_", "urgent_care_attendance", "arrival outcome diagnosis"
    ),
    **sheets(
        "doctor_workload/",
        "doctor_workload",
        "inpatient_surgery day_surgery anaesthesia",
    ),
    **sheets("doctor_workload/", "doctor_workload", "clinic urgent_care"),
    "form_f12": ("form_f12_residency", "true"),
    "form_f04": ("form_f04_referral_sources", "true"),
}


def find_published_reports(folder, stamp):
    return {
        str(path.parent.relative_to(folder)): path
        for path in folder.rglob(f"period={stamp}")
    }


def assert_report_matches_query(path, data_dir, query, condition):
    table = pq.read_table(path, partitioning=None)
    select_list = ", ".join(f'"{name}"' for name in table.column_names)
    expected = connect_duckdb(data_dir).sql(
        f"SELECT {select_list} FROM ({build_sql_statement(query)}) WHERE {condition}"
    )
    assert table.num_rows
    assert_same_rows([row.values() for row in table.to_pylist()], expected.fetchall())


def test_ambulatory_pack(spark, odd_dir, tmp_path):
    QUERIES["ambulatory_report_pack"](spark, odd_dir, date(2022, 1, 31), str(tmp_path))
    reports = find_published_reports(tmp_path, "2021-12")
    assert len(AMBULATORY_REPORTS) == 20
    assert reports.keys() == {*AMBULATORY_REPORTS, "headline"}
    for name, definition in AMBULATORY_REPORTS.items():
        assert_report_matches_query(reports[name], odd_dir, *definition)


@pytest.mark.parametrize(
    ("query", "report", "statement"),
    [
        ("form_f12_residency", "clinic_residency", "clinic_residency"),
        ("surgeon_mismatch_cases", "surgeon_specialties", "surgeon_specialty_counts"),
        (
            "theatre_irregular_cases",
            "irregular_theatre_counts",
            "theatre_irregular_counts",
        ),
        ("unmapped_code_audit", "repeated_codes", "repeated_code_audit"),
    ],
)
def test_side_output_reports_match_sql(
    spark, odd_dir, tmp_path, query, report, statement
):
    QUERIES[query](spark, odd_dir, output_dir=str(tmp_path))
    assert_report_matches_query(
        find_published_reports(tmp_path, "*")[report], odd_dir, statement, "true"
    )


def test_access_review_publishes_matrix_and_one_list_per_category(
    spark, odd_dir, tmp_path
):
    QUERIES["access_review_report"](spark, odd_dir, output_dir=str(tmp_path))
    reports = find_published_reports(tmp_path, "2022-01-15")
    assert_report_matches_query(
        reports["access_review_matrix"], odd_dir, "access_review_matrix", "true"
    )
    partition_dirs = list(reports["access_review_lists"].glob("category=*"))
    assert len(partition_dirs) == 3
    for path in partition_dirs:
        category_filter = f"category = '{path.name.partition('=')[2]}'"
        assert_report_matches_query(
            path, odd_dir, "access_review_lists", category_filter
        )
