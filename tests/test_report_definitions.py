"""Edge cases in report definitions, tested on small synthetic inputs with hand-computed results."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from tests import made_up
from tests.helpers import (
    arrow_table,
    to_multiset,
    index_by_key,
    make_rows,
    write_tables,
)
from wardbook import Period, Tables
from wardbook.catalog import QUERIES
from wardbook.plans.quality import discharge_referrals
from wardbook.sources.schemas import TABLE_SCHEMAS
from wardbook.sources.state import bed_history

JUNE_DATE = date(2021, 6, 10)
FOLLOWUP_VISIT = {
    "visit_type": "RV",
    "status": "P",
    "sub_specialty_id": "LSCHRO",
    "referral_hospital": "Intra-Dept referral Ward",
    "attn_phy": "Dr Made-up",
}


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a named query with the given ``options`` on the given rows and synthetic code maps."""

    def run_query(name, options=None, **rows):
        input_dir = write_tables(
            tmp_path_factory.mktemp("data"), code_maps=made_up.code_maps(), **rows
        )
        return QUERIES[name](spark, input_dir, **(options or {}))

    return run_query


def beds(bed_class, count, day=JUNE_DATE):
    return {"msg_date": day, "class": bed_class, "bis": count, "rep_index": 0}


def test_same_day_stay_counts_only_in_day_surgery_ward(run):
    stay = {"adm_type": "EL", "adm_date": JUNE_DATE, "disch_date": JUNE_DATE}
    admissions = [stay | {"disch_nrs_ou": ward} for ward in ("LWDSW", "LWASW")]
    patient_days = run("patient_day_facts", admissions=admissions).collect()
    assert [row.ward for row in patient_days] == ["LWDSW"]


def test_subtotal_counts_transferred_case_once_per_department(run):
    census_row = {"case_no": "1", "inflight_date": JUNE_DATE, "trt_cat": "GEN1"}
    census = [
        census_row | {"dept_ou": department} for department in ["LSCHRO", "LSFAMED"] * 2
    ]
    overall = index_by_key(run("acuity_mix", inflight=census), "acuity", "month")
    by_department = index_by_key(
        run("acuity_by_department", inflight=census), "acuity", "dept_name", "month"
    )
    assert overall["Level 1", "2021-06"].alos == 4.0
    assert by_department["Level 1", None, "2021-06"].alos == 2.0


def test_total_average_beds_sums_rounded_rows(run):
    report = run("beds_in_service", bed_status=[beds("B2", 75), beds("C", 75)])
    averages = {
        label: row.avg_beds
        for (label, month), row in index_by_key(report, "label", "month").items()
        if month
    }
    assert averages == {"B2": 2, "C": 2, None: 4}


def test_occupancy_is_zero_for_unoccupied_beds_and_null_without_beds(run):
    july = date(2021, 7, 1)
    nights = [("HD", JUNE_DATE), ("HD", july), ("B1", JUNE_DATE)]
    census = [
        {"accom_category": category, "inflight_date": day} for category, day in nights
    ]
    status = [beds("ICU", 4), beds("C", 9), beds("ICU", 4, date(2021, 8, 1))]
    report = run("occupancy_by_class", inflight=census, bed_status=status)
    occupancy = {
        key: row.occupancy
        for key, row in index_by_key(report, "bed_class", "month").items()
    }
    assert [occupancy["ICU", month] for month in ("2021-06", "2021-07", None)] == [
        0.25,
        0,
        0.25,
    ]
    assert (occupancy["C", "2021-06"], occupancy["B1", "2021-06"]) == (0, None)
    assert ("ICU", "2021-08") not in occupancy


def test_forms_and_summaries_keep_fixed_rows_on_empty_input(run):
    assert set(to_multiset(run("form_f09_deaths"))) == {
        (specialty, None, None, None)
        for specialty in ("Geriatrics", "Medicine", "Neonatology")
    }
    assert set(to_multiset(run("form_f04_referral_sources"))) == {
        ("L1", None, 0),
        ("L2", None, 0),
    }
    assert [row.new_patients for row in run("new_patients_by_quarter").collect()] == [
        0
    ] * 60
    assert [row.total for row in run("access_review_report").collect()] == [0]


def test_referral_form_can_be_limited_to_new_visits(run):
    visit = {
        "visit_date": JUNE_DATE,
        "referral_type": "Direct Access G",
        "class": "PTE",
    }
    visits = [visit | {"visit_type": visit_type} for visit_type in ("FV", "RV", "RV")]
    for new_only, expected in [(False, 3), (True, 1)]:
        form = run(
            "form_f04_referral_sources", {"new_only": new_only}, soc_visits=visits
        )
        assert index_by_key(form, "form_line", "month")["L1", None].visits == expected


def test_rolling_period_spans_year_boundary(run):
    days = [date(2021, 10, 31), date(2021, 11, 1), date(2022, 1, 31), date(2022, 2, 1)]
    census = [{"ward": "LW2", "inflight_date": day} for day in days]
    options = {"period": Period.of_months("11/2021", "01/2022")}
    assert set(
        to_multiset(run("patient_days_by_ward_wide", options, inflight=census))
    ) == {
        (1, "LW2", 1, None, 1, 2),
        (2, None, 1, None, 1, 2),
    }


def make_followup_rows(*gap_days):
    discharge = {"dept_ou": "LSCHRO", "adm_type": "EM", "disch_date": JUNE_DATE}
    return {
        "discharges": [
            discharge | {"load_seq": gap, "case_no": str(gap), "ext_pat_no": str(gap)}
            for gap in gap_days
        ],
        "soc_visits": [
            FOLLOWUP_VISIT
            | {"ext_pat_id": str(gap), "visit_date": JUNE_DATE + timedelta(gap)}
            for gap in gap_days
        ],
    }


def test_followup_window_is_2_to_119_days_after_discharge(run):
    followups = run(
        "followup_master_update", **make_followup_rows(1, 2, 119, 120)
    ).collect()
    assert {row.case_no: row.added_in_run for row in followups} == {"2": 1, "119": 2}


def test_followup_case_is_retained_after_planned_visit_is_removed(run, tmp_path):
    rows = make_followup_rows(30)
    options = {"output_dir": str(tmp_path)}
    for visits in (rows["soc_visits"], rows["soc_visits"], []):
        scorecard = run(
            "followup_scorecard",
            options,
            discharges=rows["discharges"],
            soc_visits=visits,
        )
        assert set(to_multiset(scorecard)) == {(2021, 2, 1, 1, 1.0)}


@pytest.mark.parametrize(("restrict_numerator", "rate"), [(False, 2.0), (True, 1.0)])
def test_exclusions_apply_only_to_denominator_by_default(run, restrict_numerator, rate):
    rows = make_followup_rows(30, 31)
    rows["discharges"][0]["discharge_type_text"] = "Absconded"
    options = {"restrict_numerator": restrict_numerator}
    assert run("followup_scorecard", options, **rows).first().rate == rate


def test_patient_counts_as_new_after_four_quarters_without_contact(run):
    admission = {"adm_type": "EM", "adm_dept_ou": "LSFAMED"}
    stays = [
        ("a", date(2020, 4, 1)),
        ("a", JUNE_DATE),
        ("b", date(2020, 3, 31)),
        ("b", JUNE_DATE),
    ]
    visit = {"clinical_dept": "Chronic Program"}
    contacts = [
        ("a", "RV", date(2021, 3, 1)),
        ("a", "FV", JUNE_DATE),
        ("b", "DF", JUNE_DATE),
    ]
    options = {"period": Period.of_months("07/2006", "06/2026")}
    report = run(
        "new_patients_by_quarter",
        options,
        admissions=[
            admission | {"ext_pat_id": patient_id, "adm_date": day}
            for patient_id, day in stays
        ],
        soc_visits=[
            visit
            | {"ext_pat_id": patient_id, "visit_type": visit_type, "visit_date": day}
            for patient_id, visit_type, day in contacts
        ],
    )
    quarters = index_by_key(report, "setting", "program", "year", "quarter")
    assert len(quarters) == 5 * 80
    assert quarters["inpatient", "Fast Program", 2021, 2].new_patients == 1
    assert quarters["outpatient", "Chronic Program", 2021, 2].new_patients == 0


def test_waiting_time_return_samples_directly_from_exports(run, tmp_path):
    # Synthetic export with 49 consultations in one unit and 51 in the other.
    template = "1,1/7/2021,,PT1,{},FV,Consultation,LCRHM,{},08:00, ,08:05,09:10,01:05,"
    steps = [template.format(i, "LSCHCACA" if i < 49 else "") for i in range(100)]
    (tmp_path / "july.csv").write_text(
        "\n".join(["Queue", "", "", "", "", "S/N", *steps])
    )
    sample_df = run("waiting_time_return", {"exports_dir": str(tmp_path)})
    assert to_multiset(
        sample_df.select("specialty_code", "wait_minutes", "prior_investigation")
    ) == {
        ("3", 65, 2): 49,
        ("35", 65, 2): 50,
    }


def test_bed_message_is_parsed_and_appended_once(spark, run, tmp_path):
    # Synthetic bed status email.
    body = """Wards are 80% full this morning.
        Ward 2  B2  30   27  90%
                C   20*  -   50%
        Ward 9  B1  10    5  50%
                C    4    1  25%
        Ward 5  C  closed 0   0%
                ISO  8    2  25%
        Total       72   45  62%"""
    message = {"site_id": 1, "layout": "new", "sent_at": datetime(2021, 6, 10, 8, 30)}
    messages = [
        message | {"message_id": 1, "body": None},
        message | {"message_id": 2, "body": body},
    ]
    options = {"output_dir": str(tmp_path)}

    rows = (
        run("load_bed_messages", options, bed_messages=messages)
        .orderBy("segment_no")
        .collect()
    )
    assert [
        (row.ward, row["class"], row.bis, row.occupied, row.rep_index) for row in rows
    ] == [
        ("Ward 2", "B2", 30, 27, 1),
        ("Ward 2", "C", 20, None, 1),
        ("Ward 3", "B1", 10, 5, 1),
        ("Ward 9", "C", 4, 1, 1),
        ("Ward 9", "ISO", 8, 2, 1),
    ]
    assert run("load_bed_messages", options, bed_messages=messages).count() == 0
    history_df = bed_history(spark, str(tmp_path)).read()
    assert to_multiset(history_df.select("year", "month", "day", "hour")) == {
        (2021, 6, 10, 8): 5
    }


def test_surgery_waits_interpolate_percentiles_and_flag_invalid_cases(run, tmp_path):
    waits = {"a": 0, "b": 10, "c": 20, "d": 40, "early": -1}
    bookings = [
        {
            "booking_id": days,
            "case_no": case,
            "booking_date": JUNE_DATE - timedelta(days),
        }
        for case, days in waits.items()
    ]
    bookings.append({"booking_id": 99, "case_no": "undated"})
    surgeries = [
        {"case_no": case, "operation_date": JUNE_DATE} for case in [*waits, "unbooked"]
    ]
    surgeries.append({"case_no": "undated", "operation_date": date(2021, 7, 1)})
    options = {"output_dir": str(tmp_path)}
    result = run(
        "form_f42_surgery_waits",
        options,
        surgeries=surgeries,
        surgery_bookings=bookings,
    )
    cases = index_by_key(result, "case_no")
    assert cases["early"][-5:] == ("invalid", None, 4, 15.0, pytest.approx(37.0))
    assert cases["undated"][-5:] == ("invalid", None, 0, None, None) and len(cases) == 6

    def read_first_column(pattern):
        return sorted(pq.read_table(next(tmp_path.glob(pattern)))[0].to_pylist())

    assert read_first_column("form_f42_cases/*/return_for=2021-Q2") == [
        "a",
        "b",
        "c",
        "d",
    ]
    assert read_first_column("form_f42_to_verify/*") == ["early", "undated"]
    assert read_first_column("form_f42_percentiles/*") == [2021, 2021]


def test_planned_consultation_in_completed_month_counts_as_no_show(run):
    visit = {
        "visit_type": "FV",
        "trt_ou_id": "LC1",
        "sub_specialty": "Eye",
        "visit_date": JUNE_DATE,
    }
    overrides = [
        {"status": "P"},
        {"trt_cat": "NC"},
        {"status": "P", "visit_date": date(2022, 1, 1)},
    ]
    session = {
        "resource": "clinic",
        "unit": "LC1",
        "discipline": "Eye",
        "session_date": JUNE_DATE,
    }
    report = run(
        "capacity_utilisation",
        soc_visits=[visit, visit, *(visit | override for override in overrides)],
        planned_sessions=[session | {"capacity": slots} for slots in (8, 0, None)],
    )
    assert set(to_multiset(report)) == {
        ("clinic_discipline", "LC1", detail, "2021-06", 3, 8, 2.0, 1, 0.25)
        for detail in ("Eye", None)
    }


def test_referral_validation_uses_code_maps_and_optional_type_and_destination(spark):
    institute = " Made-up Mental Health Institute"
    referral_types = {
        " Board": "Public Hospital",
        "Intra-Dept referral SOC": "Internal",
    }
    referral_types[institute] = "Agency"
    entries = made_up.make_code_map_rows(
        *(("usual_type", *entry) for entry in referral_types.items())
    )
    discharges = make_rows(
        "case_no referring_hospital_text discharge_type_text referral_type post_discharge_hospital",
        ("fine", "Intra-Dept referral SOC ", "Home", "Internal", None),
        ("lower", "intra-dept referral soc", "Home", None, None),
        ("board", "Board", "Home", None, None),
        ("entered", "Intra-Dept referral SOC", "Transfer", "Self", institute),
        ("back", institute, "Home", None, None),
        ("died", institute, "Death Coroner", None, None),
        ("elsewhere", institute, "Transfer", None, "Made-up Hospice"),
        ("unknown", "New Hospital", "To psychiatric ward", None, None),
        adm_type="EM",
        disch_date=JUNE_DATE,
    )
    optional = discharge_referrals.OPTIONAL_COLUMNS
    tables = Tables(
        spark,
        discharges=spark.createDataFrame(
            arrow_table(TABLE_SCHEMAS["discharges"] | optional, discharges)
        ),
        code_maps=spark.createDataFrame(
            arrow_table(TABLE_SCHEMAS["code_maps"], entries)
        ),
    )
    discharges_df = tables.read("discharges", optional=optional)
    issues_df = discharge_referrals.validate_referrals(discharges_df, tables.code_maps)
    assert set(
        to_multiset(issues_df.select("case_no", "reason", "found", "expected"))
    ) == {
        ("lower", "misspelt_referrer", "Others", "Intra-SOC"),
        ("board", "misleading_name", "Others", "Other inter-Hosp trf"),
        ("entered", "type_mismatch", "Self", "Internal"),
        ("entered", "destination", institute, None),
        ("back", "referrer", "Home", None),
        ("unknown", "unknown_referrer", "Other inter-Hosp trf", None),
        ("unknown", "outcome", "To psychiatric ward", None),
    }


def test_medical_departments_are_related_only_when_configured(run):
    specialties = ["Fast Medicine", "Fast Medicine", "Chronic Medicine"]
    surgeries = make_rows(
        "sub_specialty", *zip(specialties), surgeon="Dr S", operation_date=JUNE_DATE
    )
    assert run("surgeon_mismatch_cases", surgeries=surgeries).count() == 1
    options = {"related": {"Medicine": specialties}}
    assert run("surgeon_mismatch_cases", options, surgeries=surgeries).count() == 0
