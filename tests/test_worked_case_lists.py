"""Tests of facts, lists and audits against hand-computed results for a synthetic December 2021 week.

Case 1 is admitted through the emergency unit and dies in LW2. Case 2 is referred by a court and is
not yet discharged. Case 3 is only planned. Cases 4 and 5 have surgery, 6 to 8 have clinic bookings,
and the police bring case 9 to urgent care.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from tests import made_up
from tests.helpers import to_multiset, index_by_key, make_rows, write_tables
from wardbook.catalog import QUERIES

DECEMBER = "2021-12"
THEATRE = "Main Operating Theatre"
AGING = "Healthy Aging Program"
CHRONIC = "Chronic Program"
GERIATRIC = "HA Geriatric Medicine"
PALLIATIVE = "Palliative Care"
CREATED = datetime(2021, 12, 1, 8)
EDITED = datetime(2021, 12, 1, 8, 0, 1)


def day(day_of_month):
    return date(2021, 12, day_of_month)


INPUT_TABLES = {
    "code_maps": made_up.make_code_map_rows(
        ("acuity", "GEN", "Level 1"),
        ("class_abc", "C", "C"),
        ("class_abc", "SUB", "Subsidized"),
        ("class_abc", "A", "A1"),
        ("class_abc", "X", None),
        ("resident_type", "C", "Citizen"),
        ("resident_moh", "SUB", "Resident"),
        ("dept_name", "g", "Geri"),
        ("program", "g", AGING),
        ("moh_dept", "g", "Geriatrics"),
        ("moh_dept_adm", "g", "Geriatrics"),
        ("ward_cls", "LW2", "C"),
        ("nrs_ou", "Ward 2", "LW2"),
        ("cardiologist", "H1", None),
        ("psychiatrist", "M1", None),
        ("sensitive_referrer", "Court", None),
        ("usual_type", "Court", "Legal"),
        ("f04_source", "Court", "Others"),
        ("f12_line", "in person", ["Resident", "Not TeleHealth", "New", "Subsidised"]),
        ("f12_line", "remote", ["Resident", "TeleHealth", "New", "Subsidised"]),
    ),
    "admissions": make_rows(
        """case_no ext_pat_id adm_type adm_status disch_date adm_nrs_ou disch_nrs_ou adm_cls
        adm_trt_cat ref_hosp_1""",
        (
            "1",
            "P",
            "EM",
            None,
            day(3),
            "LWEDTU",
            "LW2",
            "C",
            "HD1",
            "Intra-Dept referral SOC",
        ),
        ("2", "Q", "EL", None, None, "LW3", None, "X", "GEN", "Court"),
        ("3", "R", "EL", "P", None, "LW3", None, "C", "GEN", "Court"),
        adm_date=day(1),
        adm_dept_ou="g",
        current_ward="LW2",
        wish_cls="C",
    ),
    "discharges": make_rows(
        """load_seq case_no adm_type disch_date nrs_ou dept_ou disch_class trt_cat
        referring_hospital_text discharge_type_text""",
        (1, "1", "EM", day(3), "LW2", "g", "C", "CCU1", " Hill Hospital", "Death"),
    ),
    "inflight": make_rows(
        "inflight_date ward class",
        *[(day(1), "LWASW", "C"), (day(2), "LW2", "C"), (day(2), "LW2", "C")],
        case_no="1",
        dept_ou="g",
        trt_cat="GEN",
    ),
    "bed_status": make_rows(
        "msg_date class bis rep_index",
        *[(day(2), "C", 4, 0), (day(3), "C", 4, 0)],
        site_id=1,
        ward="Ward 2",
    ),
    "bed_messages": make_rows(
        "message_id site_id layout sent_at body",
        (1, 1, "old", CREATED, "Beds: WARD 7 B1 10* 5 50% C 8 - 0% Total 18 5 28%"),
        (2, 1, "old", datetime(2021, 12, 2, 8), "WARD 7 B1 10 5 50%"),
    ),
    "surgeries": make_rows(
        "load_seq case_no adm_type sub_specialty optable ot_end_time",
        (1, "4", "EL", PALLIATIVE, "MSP", "00:00:30"),
        (2, "5", "DS", "Fast General Surgery", "2A", "23:45:00"),
        (3, "5", "DS", "Chronic General Surgery", "", "24:00:00"),
        (4, "5", "XX", GERIATRIC, None, None),
        operation_date=day(5),
        ot_begin_time="23:30:00",
        cls="A",
        treatment_ou=THEATRE,
        surgeon="Dr S",
        surgeon_mcr_no="S1",
    ),
    "soc_visits": make_rows(
        "load_seq case_no visit_type status class age attn_mcr referral_type referral_hospital",
        (1, "6", "FV", "A", "SUB", 0, "H1", "Polyclinic", "Court"),
        (2, "7", "DR", None, "SUB", 85, "M1", "GP", None),
        (3, "8", "FV", "P", "SUB", 30, "M1", "GP", "Court"),
        visit_date=day(6),
        ext_pat_id="P",
        sex="F",
        race="Other",
        trt_ou="Clinic A",
        trt_ou_id="LCA",
        clinical_dept=CHRONIC,
        sub_specialty="Heart",
    ),
    "ucc_visits": make_rows(
        "case_no visit_date age sex race arrival_mode case_end_type",
        ("9", day(7), 4, "M", "Other", "Police Vehicle", "Discharge to Prison"),
    ),
    "queue_steps": make_rows(
        "step_id ic_number appt_time wait_time",
        *[(1, "P", "09:00", "00:10"), (2, "Q", "08:30", "00:20")],
        *[(3, "R", "08:30", "01:30"), (4, "P", "09:01", "02:00")],
        service_date=day(6),
        visit_type="FV",
        service_type="Consultation",
        treatment_ou="LCA",
        wait_start_time="09:00",
    ),
    "review_files": make_rows(
        "file_name modified_at",
        *[("Ann.xlsx", EDITED), ("Bob.xlsx", CREATED), ("M.xlsx", CREATED)],
        directory="//share/Pay",
        created_at=CREATED,
    ),
}

# Expected detail rows of each report. Rows containing a null, such as totals, are excluded.
EXPECTED_CELLS = {
    "admissions_by_admit_type": [
        ("Geri", DECEMBER, "Emergency", "SOC", 1),
        ("Geri", DECEMBER, "Elective", "EL", 1),
    ],
    "admissions_by_ward_and_payer": [
        *[("ward", "LW2", DECEMBER, 1), ("ward", "LW3", DECEMBER, 1)],
        *[("paying", "Sub", DECEMBER, 1), ("paying", "Paying", DECEMBER, 1)],
    ],
    "daily_ward_activity": [
        ("discharges", DECEMBER, "LW2", 3, 1),
        ("census", DECEMBER, "LWASW", 1, 1),
        ("census", DECEMBER, "LW2", 2, 2),
    ],
    "theatre_irregular_counts": [("Dr S", "S1", PALLIATIVE, THEATRE, DECEMBER, 1)],
    "surgeon_specialty_counts": [
        ("Dr S", PALLIATIVE, DECEMBER, 1),
        ("Dr S", "General Surgery", DECEMBER, 2),
        ("Dr S", GERIATRIC, DECEMBER, 1),
    ],
    "clinic_referral_groups": [
        ("New", CHRONIC, "Heart", "Polyclinics", "Subsidised", DECEMBER, 1),
        ("Repeat", CHRONIC, "Heart", "GP", "Subsidised", DECEMBER, 1),
    ],
    "clinic_referral_detail": [
        (
            "New",
            CHRONIC,
            "Heart",
            "Not TeleHealth",
            "Polyclinic",
            "Court",
            "Subsidised",
            1,
        )
    ],
    "approx_wait_percentiles": [("LCA", DECEMBER, 3, 90, 20, 90)],
}

EXPECTED_RESULTS = {
    "admission_facts": [
        ("1", day(1), "LW2", "Emergency", "SOC", "Sub", "HD", "Citizen", "Geriatrics"),
        ("2", day(1), "LW3", "Elective", "EL", "Paying", "C", None, "Geriatrics"),
    ],
    "admission_case_list": [
        ("1", None, day(1), None, "C", "LWEDTU", day(3), None, "LW2")
    ],
    "discharge_facts": [
        (
            1,
            "1",
            day(3),
            "LW2",
            "Geri",
            AGING,
            "Geriatrics",
            "C",
            "Citizen",
            None,
            "ICU",
        )
        + ("Other inter-Hosp trf", 1)
    ],
    "procedure_facts": [
        (load_seq, case_no, day(5), setting, specialty, table, "Private", None, minutes)
        for load_seq, case_no, setting, specialty, table, minutes in [
            (1, "4", "inpatient", PALLIATIVE, "Minor Surgical Procedures", 45.5),
            (2, "5", "day", "General Surgery", "2", 30.0),
            (3, "5", "day", "General Surgery", None, None),
            (4, "5", None, GERIATRIC, None, None),
        ]
    ],
    "theatre_irregular_cases": [("4", day(5), PALLIATIVE, THEATRE, "Dr S", "S1")],
    "surgeon_mismatch_cases": [
        (4, day(5), "5", GERIATRIC, GERIATRIC, THEATRE, "Dr S", "S1", 1, 4)
    ],
    "clinic_visit_facts": [
        (load_seq, case_no, day(6), *labels, "Subsidised", "Resident", referrer)
        for load_seq, case_no, *labels, referrer in [
            (
                1,
                "6",
                "New",
                "Not TeleHealth",
                "Cardiology (I-Care)",
                "< 1",
                "Polyclinics",
            ),
            (2, "7", "Repeat", "TeleHealth", "Clinic A", "85+", "GP"),
        ]
    ],
    "form_f12_residency": [
        *[("in person", DECEMBER, 1), ("in person", None, 1)],
        *[("remote", DECEMBER, 0), ("remote", None, 0)],
    ],
    "form_f35_f36_patient_profiles": [
        ("F35", 2021, "Not TeleHealth", "< 1", "F", "Other", 1),
        ("F35", 2021, None, None, None, None, 1),
        ("F36", 2021, None, "1-4", "M", "Other", 1),
        ("F36", 2021, None, None, None, None, 1),
    ],
    "irregularity_report": [
        ("census_in_day_ward", "1", "LWASW", None, 1, day(1), day(1)),
        ("referral_mismatch", "6", "Polyclinic", "Legal", 1, day(6), day(6)),
    ],
    "unmapped_code_audit": [
        ("admissions", "adm_cls", "X", "class_abc", "no_label", 1, 1 / 3),
        ("inflight", "ward", "LWASW", "ward_cls", "no_entry", 1, 1 / 3),
        ("soc_visits", "referral_hospital", None, "f04_source", "null_code", 1, 1 / 3),
    ],
    "new_patients_custom_window": [
        ("inpatient", "Fast Program", 0),
        ("inpatient", AGING, 2),
        ("inpatient", "Palliative Program", 0),
        ("outpatient", CHRONIC, 1),
        ("outpatient", AGING, 0),
    ],
    "consult_visit_matches": [
        (1, 2, "6", "Clinic A", "1"),
        (2, 0, None, None, None),
        (3, 0, None, None, None),
    ],
    "access_review_lists": [
        (
            "Pay",
            1,
            "Bob",
            "Pending Review",
            CREATED,
            CREATED,
            "https://share/Pay/Bob.xlsx",
        ),
        ("Pay", 2, "Ann", "Reviewed", CREATED, EDITED, "https://share/Pay/Ann.xlsx"),
    ],
    "load_legacy_bed_messages": [
        (1, 1, 1, day(1), "WARD 7", "B1", 10, 5, "50%", 0),
        (1, 2, 1, day(1), "WARD 7", "C", 8, None, "0%", 0),
    ],
}


@pytest.fixture(scope="module")
def hospital(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("hospital"), **INPUT_TABLES)


@pytest.fixture(scope="module")
def results(spark, hospital):
    def run_query(name):
        return to_multiset(QUERIES[name](spark, hospital))

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in EXPECTED_CELLS | EXPECTED_RESULTS
        }


@pytest.mark.parametrize("name", EXPECTED_CELLS)
def test_detail_rows_match_expected(results, name):
    detail_rows = Counter(
        row for row in results[name].result().elements() if None not in row
    )
    assert detail_rows == Counter(EXPECTED_CELLS[name])


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_full_result_matches_expected(results, name):
    assert results[name].result() == Counter(EXPECTED_RESULTS[name])


def test_dashboard_covers_every_day_with_month_to_date_metrics(spark, hospital):
    by_day = index_by_key(
        QUERIES["ward_daily_dashboard"](spark, hospital), "ward", "stay_date"
    )
    assert len(by_day) == 365
    assert [by_day["LW2", day(day_of_month)][2:] for day_of_month in (1, 2, 3, 4)] == [
        (0, 0, 0, None, None),
        (2, 4, 0, 0.5, None),
        (0, 4, 1, 0.25, 2.0),
        (0, 0, 0, 0.25, 2.0),
    ]


def test_null_audit_lists_only_columns_with_nulls(spark, hospital):
    null_stats = index_by_key(
        QUERIES["null_column_audit"](spark, hospital), "table_name", "column_name"
    )
    assert null_stats["admissions", "disch_date"] == (
        "admissions",
        DECEMBER,
        "disch_date",
        2,
        3,
        2 / 3,
    )
    assert ("admissions", "adm_date") not in null_stats


def test_feedback_exclusion_list_includes_all_reasons(spark, hospital):
    assert sorted(QUERIES["feedback_exclusion_list"](spark, hospital).collect()) == [
        ("admissions", "2", DECEMBER, ["referrer"]),
        ("soc", "6", DECEMBER, ["referrer"]),
        ("soc", "7", DECEMBER, ["clinician"]),
        ("ucc", "9", DECEMBER, ["arrival", "custody"]),
    ]
