"""Tests of reports against hand-computed results for three synthetic stays in June 2021.

Case 1 is an emergency admission to ward LW2 from the 1st to the 4th, in a bed above their class.
Case 2 is the same patient, readmitted and discharged on the 20th. Case 3 is admitted to LW8 on the
10th and dies on the 13th; the census omits one night, duplicates one, and records one in LW2.
"""

import csv
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from tests import made_up
from tests.helpers import to_multiset, index_by_key, make_rows, write_tables
from wardbook import Period
from wardbook.catalog import QUERIES

JUNE = "2021-06"


def june(day):
    return date(2021, 6, day)


CODE_MAPS = {
    "acuity": {"GEN": "Level 1"},
    "class_abc": {"c": "C", "a": "A1"},
    "class_moh": {"c": "C", "a": "A"},
    "resident_type": {"c": "Citizen", "a": "Foreigner"},
    "resident_moh": {"a": "Non-Resident"},
    "dept_name": {"g": "Geri", "f": "Fast"},
    "program": {"g": "Aging", "f": "Acute"},
    **dict.fromkeys(["moh_dept", "moh_dept_adm"], {"g": "Geriatrics", "f": "Medicine"}),
    "specialty": {"Geriatrics": None, "Medicine": None},
    "nrs_ou": {"Ward 2": "LW2"},
}
STAYS = [
    ("1", "P", "EM", june(1), june(4), "LW2", "g", "c"),
    ("2", "P", "EM", june(20), june(20), "LW2", "g", "c"),
    ("3", "Q", "EL", june(10), june(13), "LW8", "f", "a"),
]
INPUT_TABLES = {
    "code_maps": made_up.make_code_map_rows(
        *(
            (name, code, label)
            for name, labels in CODE_MAPS.items()
            for code, label in labels.items()
        )
    ),
    "admissions": make_rows(
        """case_no ext_pat_id adm_type adm_date disch_date adm_nrs_ou adm_dept_ou adm_cls
        disch_nrs_ou disch_dept_ou disch_cls wish_cls adm_acmd_cat ref_hosp_1""",
        (*STAYS[0], "LW2", "g", "c", "C", "B1", "gp "),
        (*STAYS[1], "LW2", "g", "c", "C", "C", "Self"),
        (*STAYS[2], "LW8", "f", "a", "A1", "A1", None),
        adm_trt_cat="GEN",
    ),
    "discharges": make_rows(
        """load_seq case_no ext_pat_no adm_type adm_date disch_date nrs_ou dept_ou disch_class
        discharge_type_text discharge_w_in_24_hrs""",
        (1, *STAYS[0], "Home", None),
        (2, *STAYS[1], "Home", "X"),
        (3, *STAYS[2], "Death Coroner", None),
        referring_hospital_text="GP",
        discharge_physician_name="Dr D",
    ),
    "inflight": make_rows(
        "case_no inflight_date ward dept_ou class accom_category",
        *(("1", june(day), "LW2", "g", "c", "B1") for day in (1, 2, 3)),
        *[("3", june(10), "LW8", "f", "a", "A1")] * 2,
        ("3", june(11), "LW2", "f", "a", "A1"),
        trt_cat="GEN",
    ),
    "bed_status": make_rows(
        "msg_date class bis rep_index",
        *[(june(1), "B1", 8, 0), (june(1), "B1", 99, 1), (june(4), "B1", 8, 0)],
        site_id=1,
        ward="Ward 2",
    ),
    "bed_messages": make_rows(
        "message_id sent_at body",
        (1, datetime(2021, 6, 2, 8), "beds"),
        (2, datetime(2021, 6, 2, 9), "beds"),
        (3, datetime(2021, 6, 3, 8), None),
        site_id=1,
    ),
    "surgeries": make_rows(
        "load_seq case_no adm_type ot_begin_time ot_end_time",
        (1, "4", "DS", "08:00:00", "08:45:00"),
        (2, "4", "DS", "08:00:00", "08:45:00"),
        (3, "3", "EL", "23:00:00", "00:45:00"),
        operation_date=june(11),
        optable="3B",
        cls="a",
        clinical_dept="Surgery",
        sub_specialty="Fast General Surgery",
        treatment_ou="Day Surgery OT",
        treatment_rm="RM1",
        surgeon="Dr S",
        surgeon_mcr_no="S1",
        anaesthetist_mcr_no="N1",
    ),
    "surgery_bookings": make_rows(
        "booking_id case_no booking_date exclusion_reason",
        *[
            (1, "3", june(1), "Not fit"),
            (2, "3", june(8), None),
            (3, "4", june(2), "Own choice"),
        ],
    ),
    "planned_sessions": make_rows(
        "session_id unit room",
        *[(1, "day surgery ot", "RM1 "), (2, "Day Surgery OT", "RM2")],
        resource="theatre",
        discipline="General Surgery",
        session_date=june(11),
        capacity=240,
    ),
    "soc_visits": make_rows(
        "load_seq visit_type status class",
        *[
            (1, "FV", "A", "a"),
            (2, "RV", "A", "a"),
            (3, "RV", None, "a"),
            (4, "RV", "P", "a"),
        ],
        visit_date=june(25),
        age=42,
        sex="F",
        race="Other",
        attn_phy="Dr C",
        attn_mcr="C1",
    ),
    "ucc_visits": make_rows(
        "att_phy_name",
        *[["Dr U"], ["CANCELLATION"]],
        visit_date=june(1),
        att_phy_mcr_no="U1",
        pacs="P2",
        arrival_mode="Walk-in",
        pri_diag_code="J06",
    ),
}

# Expected detail rows of each report. Rows containing a null (totals and empty rows) are excluded.
EXPECTED_CELLS = {
    "discharges_by_doctor": [("Dr D", JUNE, 3)],
    "discharges_by_ward_and_outcome": [
        *[("ward", "LW2", JUNE, 2), ("ward", "LW8", JUNE, 1)],
        *[("within_24h", "LW2", JUNE, 1), ("within_24h", "LW8", JUNE, 0)],
        *[("outcome", "Home", JUNE, 1), ("outcome", "Death Coroner", JUNE, 1)],
    ],
    "patient_days_by_ward": [("LW2", JUNE, 5), ("LW8", JUNE, 2)],
    "finance_patient_days": [
        (sheet, *row)
        for sheet in ("class", "care")
        for row in [("Aging", "Geri", "C", JUNE, 4), ("Acute", "Fast", "A1", JUNE, 3)]
    ],
    "acuity_mix": [("Level 1", JUNE, 7, 3, 1.0, "100.0%", 2.3)],
    "acuity_by_department": [
        ("Level 1", "Geri", JUNE, 4, 4 / 7, 2.0),
        ("Level 1", "Fast", JUNE, 3, 3 / 7, 3.0),
    ],
    "beds_in_service": [("class", "B1", JUNE, 16, 1), ("ward", "LW2", JUNE, 16, 1)],
    "occupancy_by_class": [("B1", JUNE, 3, 16, 3 / 16)],
    "stay_length_by_ward": [("LW2", JUNE, 5, 2, 2.5), ("LW8", JUNE, 2, 1, 2.0)],
    "stay_length_by_department": [
        ("class", "Aging", "Geri", "C", JUNE, 4, 2, 2.0),
        ("class", "Acute", "Fast", "A1", JUNE, 3, 1, 3.0),
    ],
    "form_f09_admissions": [
        ("Geriatrics", JUNE, "Citizen", "C", 2),
        ("Medicine", JUNE, "Foreigner", "A1", 1),
    ],
    "form_f09_discharges": [
        ("Geriatrics", JUNE, "Citizen", "C", 2),
        ("Medicine", JUNE, "Foreigner", "ISO", 1),
    ],
    "form_f09_deaths": [
        ("Geriatrics", JUNE, "Citizen", 0),
        ("Medicine", JUNE, "Foreigner", 1),
    ],
    "form_f10_patient_days": [
        (JUNE, "Geriatrics", "Citizen", "C", 4),
        (JUNE, "Medicine", "Foreigner", "A", 3),
    ],
    "form_f03_lodger_admissions": [("Geriatrics", JUNE, "Emergency", "C", "B1", 1)],
    "day_surgery_volume": [
        (
            "Surgery",
            "Fast General Surgery",
            "Day Surgery OT",
            "Foreigner",
            "Private",
            JUNE,
            2,
            1,
        )
    ],
    "form_f14_f15_operation_tables": [
        ("F14", "General Surgery", "3", JUNE, 1),
        ("F15", "General Surgery", "3", JUNE, 2),
    ],
    "theatre_minutes": [("Day Surgery OT", "General Surgery", "RM1", JUNE, 180.0)],
    "clinic_demographics": [
        ("New", "Not TeleHealth", "40-44", "F", "Other", JUNE, 1),
        ("Repeat", "Not TeleHealth", "40-44", "F", "Other", JUNE, 2),
    ],
    "clinic_residency": [
        ("Non-Resident", "Not TeleHealth", "New", "Private", JUNE, 1),
        ("Non-Resident", "Not TeleHealth", "Repeat", "Private", JUNE, 2),
    ],
    "urgent_care_attendance": [("arrival", "P2", "Walk-in", JUNE, 1)],
    "form_f44_urgent_care_diagnoses": [("J06", 2021, 1)],
}

EXPECTED_RESULTS = {
    "occupancy_by_ward": [
        (ward, month, *measures)
        for month in (JUNE, None)
        for ward, *measures in [
            ("LW2", 5, 16, 0.3125, "31.2%"),
            ("LW8", 2, None, None, ""),
            (None, 7, 16, 0.4375, "43.8%"),
        ]
    ],
    "form_f03a_lodger_days": [
        *[("Geriatrics", JUNE, "C", "B1", 3), ("Geriatrics", None, None, None, 3)],
        *[("Medicine", JUNE, "C", "B1", None), ("Medicine", None, None, None, None)],
    ],
    "finance_discharges": [
        (sheet, *labels, month, count)
        for month in (JUNE, None)
        for sheet, geriatric, acute in [
            ("dept", ("Aging", "Geri", None, None), ("Acute", "Fast", None, None)),
            ("class", ("Aging", "Geri", None, "C"), ("Acute", "Fast", None, "A1")),
            (
                "resident",
                (None, "Geri", "Citizen", "C"),
                (None, "Fast", "Foreigner", "A1"),
            ),
            ("care", ("Aging", "Geri", None, "C"), ("Acute", "Fast", None, "ISO")),
            (
                "referral",
                ("Aging", "Geri", None, "Others"),
                ("Acute", "Fast", None, "Others"),
            ),
        ]
        for labels, count in [(geriatric, 2), (acute, 1), ([None] * 4, 3)]
    ],
    "doctor_workload": [
        (*labels, month, count)
        for month in (JUNE, None)
        for *labels, count in [
            ("inpatient_surgery", "Dr S", "S1", None, 1),
            ("inpatient_surgery", None, None, None, 1),
            *[
                ("day_surgery", "Dr S", "S1", None, 2),
                ("day_surgery", None, None, None, 2),
            ],
            *[
                ("anaesthesia", None, "N1", "Private", 3),
                ("anaesthesia", None, None, None, 3),
            ],
            *[
                ("clinic", "Dr C", "C1", "New", 1),
                ("clinic", "Dr C", "C1", "Repeat", 2),
            ],
            ("clinic", None, None, None, 3),
            *[
                ("urgent_care", "Dr U", "U1", None, 1),
                ("urgent_care", None, None, None, 1),
            ],
        ]
    ],
    "readmission_rate": [("g", JUNE, 2, 1, 0.5)],
    "census_reconciliation": [("3", 3, 1, 1, 0, 1)],
    "discharge_record_mismatches": [
        ("1", "referring_hospital_text", "gp ", "GP", "spelling", JUNE),
        ("2", "referring_hospital_text", "Self", "GP", "conflict", JUNE),
    ],
    "ward_transfer_history": [
        ("1", 1, "LW2", june(1), june(3), 3, None, None),
        ("3", 1, "LW8", june(10), june(10), 1, None, "LW2"),
        ("3", 2, "LW2", june(11), june(11), 1, "LW8", None),
    ],
    "bed_history_gaps": [
        (1, june(2), june(3), 2, 8, 16, 1),
        (1, june(5), date(2022, 1, 14), 224, 8, 1792, 0),
    ],
    "form_f42_surgery_waits": [
        (
            case_no,
            2021,
            2,
            "General Surgery",
            booking_date,
            june(11),
            *status_fields,
            1,
            10.0,
            10.0,
        )
        for case_no, booking_date, *status_fields in [
            ("3", june(1), None, "reported", 10),
            ("4", june(2), "Own choice", "excluded", None),
        ]
    ],
    "capacity_utilisation": [
        (
            f"theatre_{sheet}",
            unit,
            detail,
            JUNE,
            sessions,
            capacity,
            used,
            0,
            utilisation,
        )
        for sheet, unit, detail, sessions, capacity, used, utilisation in [
            ("discipline", "Day Surgery OT", "General Surgery", 1, 240, 180.0, 0.75),
            ("discipline", "Day Surgery OT", None, 1, 240, 180.0, 0.75),
            ("room", "Day Surgery OT", "RM1", 0, 0, 180.0, None),
            ("room", "Day Surgery OT", "RM2", 1, 240, 0.0, 0.0),
            ("room", "Day Surgery OT", None, 1, 240, 180.0, 0.75),
        ]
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


def test_sheets_preserve_order_and_include_all_header_levels(spark, tmp_path):
    census = [
        *INPUT_TABLES["inflight"],
        {"inflight_date": date(2021, 7, 9), "ward": "LW3"},
    ]
    created_at = datetime(2021, 6, 1)
    files = make_rows(
        "directory file_name modified_at",
        ("//share/Pay", "Ann.xlsx", created_at + timedelta(1)),
        ("//share/Lab", "Bob.xlsx", created_at),
        created_at=created_at,
    )
    data_dir = write_tables(
        tmp_path / "data", **INPUT_TABLES | {"inflight": census, "review_files": files}
    )
    period = Period.of_months("06/2021", "07/2021")
    output_dir = tmp_path / "sheets"
    grid_df = QUERIES["publish_report_sheets"](
        spark, data_dir, period, str(output_dir), all_months=True
    )

    def read_sheet(sheet):
        part_files = sorted(output_dir.glob(f"{sheet}/period=2021-06_2021-07/*.csv"))
        lines = (
            line for path in part_files for line in path.read_text().splitlines()[1:]
        )
        return [" ".join(cell or "." for cell in row) for row in csv.reader(lines)]

    assert read_sheet("daily_census") == [
        "2021-07 . 2021-07 Total . . . .",
        "2021-07 . 9 . . . . .",
        "2021-07 LW3 1 1 . . . .",
        "2021-07 Total 1 1 . . . .",
        "2021-06 . 2021-06 2021-06 2021-06 2021-06 2021-06 Total",
        "2021-06 . 1 2 3 10 11 .",
        "2021-06 LW2 1 1 1 . 1 4",
        "2021-06 LW8 . . . 2 . 2",
        "2021-06 Total 1 1 1 2 1 6",
    ]
    assert read_sheet("form_f09_deaths") == [
        ". . 2021-06 2021-06 Total",
        ". . Citizen Foreigner .",
        ". Geriatrics 0 . 0",
        ". Medicine . 1 1",
    ]
    assert read_sheet("access_review_matrix") == [
        ". . Lab Pay",
        ". Bob Pending Review -",
        ". Ann - Reviewed",
    ]
    assert read_sheet("access_review_links") == [
        ". . Lab Pay",
        ". Bob https://share/Lab/Bob.xlsx .",
        ". Ann . https://share/Pay/Ann.xlsx",
    ]
    cells = index_by_key(grid_df, "sheet", "block_no", "line_no", "column_no")
    assert cells["daily_census", 2, 2, 4] == (
        "daily_census",
        2,
        JUNE,
        2,
        "LW8",
        4,
        [JUNE, "10"],
        2,
    )
    assert cells["form_f10_patient_days", 1, 3, 3][2:] == (JUNE, 3, None, 3, [], 7)
    empty_cell = cells["form_f03_lodger_admissions", 1, 2, 1]
    assert (empty_cell.heading, empty_cell.cell) == (
        [JUNE, "Emergency", "C", "B1"],
        None,
    )
    assert len({sheet for sheet, *_ in cells}) == 8


def test_ward_sheet_columns_are_named_by_calendar_month(spark, hospital):
    sheet_df = QUERIES["patient_days_by_ward_wide"](
        spark, hospital, Period.of_months(None, "01/2022")
    )
    assert sheet_df.columns[2:4] + sheet_df.columns[-2:] == [
        "m02",
        "m03",
        "m01",
        "total",
    ]
    assert index_by_key(sheet_df, "ward")["LW2"].m06 == 5


def test_forecast_extrapolates_linear_trend_per_weekday(spark, tmp_path):
    visit = {"visit_type": "FV", "trt_ou_id": "LC1", "sub_specialty": "Eye"}
    mondays = [june(7 * week) for week in (1, 2, 2, 3, 3, 3, 4, 4, 4, 4)]
    data_dir = write_tables(
        tmp_path, soc_visits=[visit | {"visit_date": day} for day in mondays]
    )
    forecast_df = QUERIES["forecast_clinic_demand"](
        spark, data_dir, Period(june(1), june(30))
    )
    by_day = index_by_key(forecast_df, "forecast_date")
    actual = [value for day in (5, 12, 13) for value in by_day[date(2021, 7, day)][3:]]
    assert actual == pytest.approx([5, 2.5, 6, 2.5, 0, 0])


def test_rare_diagnosis_affects_predicted_stay_at_high_cardinality(spark, tmp_path):
    def make_admission(code, nights, adm_date=date(2020, 3, 1)):
        dates = {"adm_date": adm_date, "disch_date": adm_date + timedelta(nights)}
        return {"case_no": code, "diagnosis_code": code, "adm_type": "EM", **dates}

    train_rows = [
        make_admission(f"common {n}", 1 + 6 * (n % 2)) for n in range(600)
    ] * 10 + [make_admission("rare", 255)]
    test_rows = [
        make_admission(code, 1, june(1))
        for code in ("rare", "unseen", "common 598", "common 599")
    ]
    data_dir = write_tables(tmp_path, admissions=train_rows + test_rows)
    predictions_df = QUERIES["predict_stay_length"](spark, data_dir).select(
        "case_no", "expected_nights"
    )
    # 4 * 64 ** (1 / 6) - 1, then 4 - 1, then 4 * 2 ** (-10 / 15) - 1 and 4 * 2 ** (10 / 15) - 1.
    expected = {"rare": 7.0, "unseen": 3.0, "common 598": 1.5, "common 599": 5.4}
    assert dict(predictions_df.collect()) == pytest.approx(expected, abs=0.11)
