"""Named procedure, clinic and urgent-care queries.

Procedure and urgent-care queries use an open-ended period so that they include the current month
to date. In every cross-tab, a null label marks the total over that dimension.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.functions.ambulatory_rules import (
    SURGICAL_DISCIPLINES,
    specialty,
    theatre_seconds,
)
from wardbook.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE, Period
from wardbook.plans.ambulatory import clinics, facts, pack, surgery, workload
from wardbook.sources.reports import publish
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize, new_work_path

PROCEDURE_FACT_COLUMNS = """
    load_seq case_no operation_date setting specialty operation_table pat_class resident_type
    theatre_minutes
""".split()
VISIT_FACT_COLUMNS = """
    load_seq case_no visit_date visit_tag telehealth clinic age_group pat_class resident_moh
    referral_group
""".split()


def ambulatory_report_pack(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the monthly procedure, clinic and urgent-care reports; return headline volumes."""
    output_dir = output_dir or new_work_path(spark, "ambulatory-reports")
    return pack.publish_ambulatory_pack(Tables(spark, data_dir), run_date, output_dir)


def procedure_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each procedure with its setting, specialty, fee table, class and theatre minutes."""
    procedures = facts.load_classified_procedures(Tables(spark, data_dir), period)
    return procedures.withColumn("theatre_minutes", theatre_seconds() / 60).select(
        *PROCEDURE_FACT_COLUMNS
    )


def clinic_visit_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each attended clinic visit with the dimensions used by the outpatient reports."""
    return facts.load_classified_visits(Tables(spark, data_dir), period).select(
        *VISIT_FACT_COLUMNS
    )


def day_surgery_volume(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly day procedures and episodes by department, location, residency and class."""
    procedures = facts.load_classified_procedures(
        Tables(spark, data_dir), period.open_ended()
    )
    return surgery.day_surgery_volume(surgery.day_procedures_and_episodes(procedures))


def form_f14_f15_operation_tables(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry forms F14 and F15: inpatient and day procedures by specialty and fee table."""
    return surgery.procedures_by_operation_table(
        facts.procedures(Tables(spark, data_dir), period.open_ended())
    )


def theatre_minutes(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Sum monthly theatre minutes, including turnaround, by unit, specialty and room."""
    procedures = facts.procedures(Tables(spark, data_dir), period.open_ended())
    return surgery.theatre_minutes(surgery.theatre_cases(procedures))


def theatre_irregular_cases(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Return theatre cases booked to non-surgical services and publish their monthly counts."""
    procedures = facts.procedures(Tables(spark, data_dir), period.open_ended())
    irregular_cases = materialize(
        surgery.irregular_theatre_cases(surgery.theatre_cases(procedures))
    )
    reports = {
        "irregular_theatre_counts": surgery.irregular_theatre_counts(irregular_cases)
    }
    publish(
        reports,
        output_dir or new_work_path(spark, "theatre-checks"),
        period.last_month().label,
    )
    return irregular_cases.select(*surgery.IRREGULAR_CASE_COLUMNS)


def theatre_irregular_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly theatre cases booked to non-surgical services, by surgeon, service and unit."""
    cases = surgery.theatre_cases(
        facts.procedures(Tables(spark, data_dir), period.open_ended())
    )
    return surgery.irregular_theatre_counts(surgery.irregular_theatre_cases(cases))


def surgeon_specialty_counts(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly procedures by surgeon and specialty."""
    procedures = facts.procedures(Tables(spark, data_dir), period.open_ended())
    return surgery.procedures_by_surgeon_and_specialty(procedures)


def surgeon_mismatch_cases(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
    related: Mapping[str, Sequence[str]] = SURGICAL_DISCIPLINES,
) -> DataFrame:
    """Return procedures in each surgeon's least frequent specialty, as likely booking errors.

    Also publishes the monthly counts by surgeon and specialty for comparison.
    Sub-specialties in the same ``related`` group are treated as one specialty.
    """
    procedures = facts.procedures(Tables(spark, data_dir), period.open_ended())
    procedures = procedures.withColumn("specialty", specialty(related))
    reports = {
        "surgeon_specialties": surgery.procedures_by_surgeon_and_specialty(procedures)
    }
    publish(
        reports,
        output_dir or new_work_path(spark, "surgeon-checks"),
        period.last_month().label,
    )
    return surgery.surgeon_mismatch_cases(procedures)


def clinic_attendance(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly visits by clinic and subsidy: overall, by new or repeat, and by department."""
    return clinics.attendance(
        facts.load_classified_visits(Tables(spark, data_dir), period)
    )


def clinic_referral_groups(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly clinic visits by department and referral group, for finance."""
    return clinics.visits_by_referral_group(
        facts.load_classified_visits(Tables(spark, data_dir), period)
    )


def clinic_referral_detail(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count clinic visits in the period's last month by service and individual referrer."""
    visits = facts.load_classified_visits(Tables(spark, data_dir), period.last_month())
    return clinics.visits_by_referral_detail(visits)


def clinic_demographics(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly new and repeat clinic visits by telehealth, age band, sex and ethnic group."""
    return clinics.visits_by_demographics(
        facts.load_attended_visits(Tables(spark, data_dir), period)
    )


def clinic_residency(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly clinic visits by residency, telehealth, new or repeat, and subsidy."""
    return clinics.visits_by_residency(
        facts.load_classified_visits(Tables(spark, data_dir), period)
    )


def form_f12_residency(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Build ministry form F12: clinic visits by residency, telehealth, new or repeat, and subsidy.

    The counts are published before being mapped to the form because some match no form line.
    """
    tables = Tables(spark, data_dir)
    reports = {
        "clinic_residency": clinics.visits_by_residency(
            facts.load_classified_visits(tables, period)
        )
    }
    report_dir = output_dir or new_work_path(spark, "form-f12")
    published = publish(reports, report_dir, period.last_month().label)
    return clinics.f12_residency(published["clinic_residency"], tables.code_maps)


def form_f04_referral_sources(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    new_only: bool = False,
) -> DataFrame:
    """Build ministry form F04: clinic visits by referral source, subsidy and telehealth."""
    tables = Tables(spark, data_dir)
    visits = facts.load_classified_visits(tables, period)
    return clinics.f04_referral_sources(visits, tables.code_maps, new_only)


def form_f35_f36_patient_profiles(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build yearly ministry forms F35/F36: new clinic and urgent-care visits by age, sex and race."""
    tables = Tables(spark, data_dir)
    visits = facts.load_attended_visits(tables, period)
    urgent_visits = facts.urgent_visits(tables, period)
    return clinics.patient_profiles(visits, urgent_visits)


def form_f44_urgent_care_diagnoses(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Build yearly ministry form F44: urgent-care attendance by diagnosis code."""
    return clinics.urgent_care_diagnoses(
        facts.urgent_visits(Tables(spark, data_dir), period)
    )


def urgent_care_attendance(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count monthly urgent-care visits by triage level with arrival mode or outcome, and by diagnosis."""
    urgent_visits = facts.urgent_visits(Tables(spark, data_dir), period.open_ended())
    return clinics.urgent_care_attendance(urgent_visits)


def doctor_workload(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly workload per surgeon, anaesthetist, clinic doctor and urgent-care doctor."""
    return workload.doctor_workload(
        *facts.AmbulatoryFacts.of(Tables(spark, data_dir), period)
    )
