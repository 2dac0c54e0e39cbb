"""The monthly procedure, clinic and urgent-care job: four report sets and the headline volumes.

Each feed is scanned once to compute the aggregates for all reports. Procedures are scanned a second
time to deduplicate them by case. The reports are then computed from these summaries.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.crosstab import (
    MONTH,
    union_by_name,
    aggregate_cells,
    with_grand_total,
)
from wardbook.operators.summaries import SumSpec, write_summaries
from wardbook.period import Period
from wardbook.plans.ambulatory import clinics, facts, surgery, workload
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.reports import publish
from wardbook.sources.tables import Tables
from wardbook.workspace import scratch_folder, run_concurrently

PROCEDURE_LABELS = ["month", "setting", "specialty", "operation_table"]
DAY_SURGERY_LABELS = ["month", *surgery.DAY_SURGERY_LABELS]
THEATRE_LABELS = ["month", "treatment_ou", "specialty", "treatment_rm"]
VISIT_LABELS = """
    month visit_tag telehealth clinical_dept sub_specialty clinic pat_class resident_moh
    referral_type referral_hospital referral_group
""".split()
PERSON_LABELS = ["month", "visit_tag", "telehealth", "age_group", "sex", "race"]
URGENT_LABELS = (
    "month pacs arrival_mode case_end_type pri_diag_code pri_diag_desc".split()
)

PROCEDURES = ["procedure_count"]
VISITS = ["visits"]


class AmbulatorySummaries(NamedTuple):
    procedures: DataFrame
    day_procedures: DataFrame
    surgeons: DataFrame
    anaesthetists: DataFrame
    episodes: DataFrame
    theatre_cases: DataFrame
    visits: DataFrame
    visitors: DataFrame
    clinic_doctors: DataFrame
    urgent: DataFrame
    urgent_doctors: DataFrame


def publish_ambulatory_pack(
    tables: Tables, run_date: date, output_dir: str
) -> DataFrame:
    """Publish the reports for the twelve months before ``run_date``; return the headline volumes.

    Report sets are written to the ``activity``, ``doctor_workload``, ``form_f12`` and ``form_f04``
    folders. Every table is labelled with the report month (the last complete month).
    """
    period = Period.before(run_date)
    code_maps = tables.code_maps

    def publish_reports(
        folder: str, reports: dict[str, DataFrame]
    ) -> Mapping[str, DataFrame]:
        return publish(reports, f"{output_dir}{folder}", period.last_month().label)

    with scratch_folder(tables.spark, "ambulatory-pack") as scratch_dir:
        summaries = _build_summaries(tables, period, scratch_dir)
        doctor_summaries = (
            summaries.surgeons,
            summaries.anaesthetists,
            summaries.clinic_doctors,
            summaries.urgent_doctors,
        )
        published, *_ = run_concurrently(
            tables.spark,
            lambda: publish_reports("", {"headline": _build_headline(summaries)}),
            lambda: publish_reports(
                "", build_clinic_forms(summaries.visits, code_maps)
            ),
            lambda: publish_reports("/activity", _build_procedure_reports(summaries)),
            lambda: publish_reports(
                "/activity", _build_clinic_reports(summaries, period)
            ),
            lambda: publish_reports(
                "/activity", _build_urgent_care_reports(summaries.urgent)
            ),
            lambda: publish_reports(
                "/doctor_workload", workload.build_workload_sheets(*doctor_summaries)
            ),
        )
    return published["headline"]


def _build_summaries(
    tables: Tables, period: Period, folder: str
) -> AmbulatorySummaries:
    """Pre-aggregate each feed. Only procedures and urgent care include the current month."""
    procedures = facts.load_classified_procedures(tables, period.open_ended())
    procedure_specs = {
        "procedures": SumSpec(PROCEDURE_LABELS, PROCEDURES),
        "day_procedures": SumSpec(
            DAY_SURGERY_LABELS, PROCEDURES, F.col("setting") == "day"
        ),
        "surgeons": SumSpec(
            [MONTH, "setting", "surgeon", "surgeon_mcr_no"], PROCEDURES
        ),
        "anaesthetists": SumSpec(
            [MONTH, "anaesthetist_mcr_no", "pat_class"], PROCEDURES
        ),
    }
    case_specs = {
        "episodes": SumSpec(DAY_SURGERY_LABELS, ["episodes"], F.isnotnull("episodes")),
        "theatre_cases": SumSpec(THEATRE_LABELS, ["seconds"], F.isnotnull("seconds")),
    }
    visit_specs = {
        "visits": SumSpec(VISIT_LABELS, VISITS),
        "visitors": SumSpec(PERSON_LABELS, VISITS),
        "clinic_doctors": SumSpec([MONTH, "attn_phy", "attn_mcr", "visit_tag"], VISITS),
    }
    urgent_specs = {
        "urgent": SumSpec(URGENT_LABELS, VISITS),
        "urgent_doctors": SumSpec([MONTH, "att_phy_name", "att_phy_mcr_no"], VISITS),
    }
    summary_groups = run_concurrently(
        tables.spark,
        lambda: write_summaries(
            facts.load_classified_visits(tables, period), visit_specs, folder
        ),
        lambda: write_summaries(
            surgery.episodes_and_theatre_cases(procedures), case_specs, folder
        ),
        lambda: write_summaries(procedures, procedure_specs, folder),
        lambda: write_summaries(
            facts.urgent_visits(tables, period.open_ended()), urgent_specs, folder
        ),
    )
    return AmbulatorySummaries(**ChainMap(*summary_groups))


def build_clinic_forms(visits: DataFrame, code_maps: CodeMaps) -> dict[str, DataFrame]:
    return {
        "form_f12": clinics.f12_residency(
            clinics.visits_by_residency(visits), code_maps
        ),
        "form_f04": clinics.f04_referral_sources(visits, code_maps),
    }


def _build_procedure_reports(summaries: AmbulatorySummaries) -> dict[str, DataFrame]:
    volume = surgery.day_surgery_volume(
        union_by_name(summaries.day_procedures, summaries.episodes)
    )
    by_operation_table = surgery.procedures_by_operation_table(summaries.procedures)
    return {
        "day_surgery_procedures": volume.drop("episodes"),
        "day_surgery_episodes": volume.drop("procedure_count"),
        "theatre_minutes": surgery.theatre_minutes(summaries.theatre_cases),
        "inpatient_operation_tables": by_operation_table.filter(F.col("form") == "F14"),
        "day_operation_tables": by_operation_table.filter(F.col("form") == "F15"),
    }


def _build_clinic_reports(
    summaries: AmbulatorySummaries, period: Period
) -> dict[str, DataFrame]:
    visits = summaries.visits
    last_month_visits = visits.filter(period.last_month().covers(MONTH))
    return {
        "clinic_attendance": clinics.ATTENDANCE_SHEETS.pick(
            clinics.attendance(visits), "dept"
        ),
        "clinic_referral_groups": clinics.visits_by_referral_group(visits),
        "clinic_residency": clinics.visits_by_residency(visits),
        "clinic_demographics": clinics.visits_by_demographics(summaries.visitors),
        "clinic_referral_detail": clinics.visits_by_referral_detail(last_month_visits),
    }


def _build_urgent_care_reports(urgent_visits: DataFrame) -> dict[str, DataFrame]:
    sheets = clinics.URGENT_CARE_SHEETS
    report = clinics.urgent_care_attendance(urgent_visits)
    return {
        f"urgent_care_{sheet}": sheets.pick(report, sheet) for sheet in sheets.sources
    }


def _build_headline(summaries: AmbulatorySummaries) -> DataFrame:
    """Build monthly headline volumes, including rows with unmapped codes that the reports omit."""
    procedure_count = F.col("procedure_count")
    visit_count = F.col("visits")
    volume_exprs = {
        "day_procedures": F.when(F.col("setting") == "day", procedure_count),
        "day_episodes": F.col("episodes"),
        "inpatient_procedures": F.when(
            F.col("setting") == "inpatient", procedure_count
        ),
        "new_visits": F.when(F.col("visit_tag") == "New", visit_count),
        "repeat_visits": F.when(F.col("visit_tag") == "Repeat", visit_count),
        "telehealth_visits": F.when(F.col("telehealth") == "TeleHealth", visit_count),
        "urgent_visits": F.col("urgent_visits"),
    }
    activity = union_by_name(
        summaries.procedures.dropna(subset=["setting"]),
        summaries.episodes.select(MONTH, "episodes"),
        summaries.visits,
        summaries.urgent.select(MONTH, visit_count.alias("urgent_visits")),
    )
    measures = list(volume_exprs)
    cells = aggregate_cells(activity.withColumns(volume_exprs), [MONTH], measures)
    return with_grand_total(cells, MONTH, measures)
