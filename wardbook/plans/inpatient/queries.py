"""Named inpatient queries. In every crosstab, a null dimension marks the total across it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.period import DEFAULT_PERIOD, Period
from wardbook.plans.inpatient import (
    acuity,
    beds,
    facts,
    flow,
    forms,
    pack,
    sheets,
    transfers,
)
from wardbook.sources.tables import Tables
from wardbook.workspace import new_work_path

ADMISSION_FACT_COLUMNS = """
    case_no adm_date ward admit_type admit_sub_type paying_status care_class resident_type moh_dept
""".split()
DISCHARGE_FACT_COLUMNS = """
    load_seq case_no disch_date nrs_ou dept_name program moh_dept class_abc resident_type acuity
    care_class referral_group death
""".split()
PATIENT_DAY_FACT_COLUMNS = """
    case_no stay_date origin ext_pat_id los ward acuity dept_name program moh_dept class_abc
    resident_type care_class care_class_moh
""".split()


def inpatient_report_pack(
    spark: SparkSession,
    data_dir: str,
    start: str | None = None,
    end: str = f"{DEFAULT_PERIOD.end:%m/%Y}",
    output_dir: str | None = None,
    all_months: bool = False,
) -> DataFrame:
    """Publish the 38 monthly inpatient reports and return the headline metrics they reconcile to.

    ``start`` and ``end`` use mm/yyyy format. Without ``start``, the reports cover twelve months.
    """
    period = Period.of_months(start, end)
    output_dir = output_dir or new_work_path(spark, "inpatient-reports")
    return pack.publish_inpatient_pack(
        Tables(spark, data_dir), period, output_dir, all_months
    )


def publish_report_sheets(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    output_dir: str | None = None,
    all_months: bool = False,
) -> DataFrame:
    """Publish the ministry forms and daily ward reports as ordered sheets and return their cells.

    The sheets cover the last month of ``period``, or the whole period if ``all_months`` is set.
    Without ``period``, they cover all twelve months before the default run date.
    """
    report_period = (
        DEFAULT_PERIOD
        if period is None
        else period if all_months else period.last_month()
    )
    target_dir = output_dir or new_work_path(spark, "report-sheets")
    return sheets.publish_sheets(Tables(spark, data_dir), report_period, target_dir)


def ward_transfer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stay's ward spells, with their dates and the previous and next wards."""
    return transfers.build_ward_spells(Tables(spark, data_dir).read("inflight"))


def admission_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return ward admissions with the dimensions that reports and forms group by."""
    return facts.load_classified_admissions(Tables(spark, data_dir), period).select(
        *ADMISSION_FACT_COLUMNS
    )


def discharge_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return ward discharges with the dimensions used by the finance and mortality reports."""
    discharges = facts.load_classified_discharges(Tables(spark, data_dir), period)
    return discharges.withColumnRenamed("deaths", "death").select(
        *DISCHARGE_FACT_COLUMNS
    )


def patient_day_facts(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return census nights and same-day stays with the occupancy and stay report dimensions."""
    return facts.load_classified_patient_days(Tables(spark, data_dir), period).select(
        *PATIENT_DAY_FACT_COLUMNS
    )


def admission_case_list(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the final month's emergency and elective admissions to CSV for the pharmacy."""
    month = period.last_month()
    admissions = facts.load_inpatient_admissions(Tables(spark, data_dir), month)
    return flow.export_case_list(
        admissions, month, output_dir or new_work_path(spark, "case-list")
    )


def admissions_by_ward_and_payer(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly admissions by ward and by paying status (full-paying or subsidised)."""
    return flow.admissions_by_ward_and_payer(
        facts.load_ward_admissions(Tables(spark, data_dir), period)
    )


def admissions_by_admit_type(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly emergency and elective admissions by admitting department and sub-type."""
    admissions = facts.load_classified_admissions(Tables(spark, data_dir), period)
    return flow.admissions_by_admit_type(admissions)


def discharges_by_ward_and_outcome(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly discharges by ward, those within 24 hours by ward, and the rest by outcome."""
    discharges = facts.load_ward_discharges(Tables(spark, data_dir), period)
    return flow.discharges_by_ward_and_outcome(discharges)


def discharges_by_doctor(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly discharges by discharging doctor, used as ward workload in job plans."""
    return flow.discharges_by_doctor(
        facts.load_ward_discharges(Tables(spark, data_dir), period)
    )


def daily_ward_activity(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return daily discharge and census counts by ward, for meal and supply planning.

    Short-stay units are included.
    """
    tables = Tables(spark, data_dir)
    daily_discharges = flow.daily_counts(
        facts.load_inpatient_discharges(tables, period), "disch_date", "nrs_ou"
    )
    daily_census = flow.daily_counts(
        tables.read("inflight", period), "inflight_date", "ward"
    )
    return daily_discharges.select(F.lit("discharges").alias("sheet"), "*").union(
        daily_census.select(F.lit("census"), "*")
    )


def finance_discharges(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly discharges by department, class, residency, care class and referrer."""
    return flow.finance_discharges(
        facts.load_classified_discharges(Tables(spark, data_dir), period)
    )


def finance_patient_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly patient days by department, class and care class."""
    return flow.finance_patient_days(
        facts.load_classified_patient_days(Tables(spark, data_dir), period)
    )


def patient_days_by_ward(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly patient days by ward, for nursing and infection control."""
    return flow.patient_days_by_ward(
        facts.patient_days(Tables(spark, data_dir), period)
    )


def patient_days_by_ward_wide(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return patient days by ward as published: a column per month, plus row and column totals."""
    patient_days = facts.patient_days(Tables(spark, data_dir), period)
    return flow.patient_days_by_ward_wide(patient_days, period)


def acuity_mix(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly patient days, share and days per distinct case for each acuity level."""
    return acuity.acuity_mix(
        facts.load_classified_patient_days(Tables(spark, data_dir), period)
    )


def acuity_by_department(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return patient days, share and length of stay by acuity and department.

    The result is zero-filled and includes subtotals.
    """
    patient_days = facts.load_classified_patient_days(Tables(spark, data_dir), period)
    return acuity.acuity_by_department(patient_days, period)


def form_f09_admissions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F09: monthly admissions by listed specialty, residency and care class."""
    tables = Tables(spark, data_dir)
    return forms.f09_admissions(
        facts.load_classified_admissions(tables, period), tables.code_maps
    )


def form_f09_discharges(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F09: monthly discharges by listed specialty, residency and care class."""
    tables = Tables(spark, data_dir)
    return forms.f09_discharges(
        facts.load_classified_discharges(tables, period), tables.code_maps
    )


def form_f09_deaths(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F09: monthly deaths.

    A cell is 0 if it has discharges but no deaths, and null if it has no discharges.
    """
    tables = Tables(spark, data_dir)
    return forms.build_f09_deaths(
        facts.load_classified_discharges(tables, period), tables.code_maps
    )


def form_f10_patient_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F10: patient days by specialty, residency and care class.

    The form has one section per month.
    """
    return forms.build_f10_patient_days(
        facts.load_classified_patient_days(Tables(spark, data_dir), period)
    )


def form_f03_lodger_admissions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F03: admissions to a higher bed class than the patient requested."""
    tables = Tables(spark, data_dir)
    admissions = facts.load_classified_admissions(tables, period)
    return forms.build_f03_lodger_admissions(admissions, tables.code_maps)


def form_f03a_lodger_days(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Build ministry form F03a: patient days where the bed class differs from the paying class."""
    tables = Tables(spark, data_dir)
    return forms.build_f03a_lodger_days(
        facts.load_classified_patient_days(tables, period), tables.code_maps
    )


def beds_in_service(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly bed days and average daily beds in service, by class and by ward."""
    return beds.beds_in_service(
        facts.load_classified_bed_days(Tables(spark, data_dir), period)
    )


def occupancy_by_ward(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly bed occupancy (patient days / bed days) by ward."""
    tables = Tables(spark, data_dir)
    patient_days = facts.patient_days(tables, period)
    bed_days = facts.load_classified_bed_days(tables, period)
    return beds.occupancy_by_ward(patient_days, bed_days)


def occupancy_by_class(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly bed occupancy by bed class, counting high dependency as intensive care."""
    tables = Tables(spark, data_dir)
    patient_days = facts.patient_days(tables, period)
    bed_days = facts.bed_days(tables, period)
    return beds.occupancy_by_class(patient_days, bed_days, period)


def stay_length_by_ward(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly average length of stay (patient days / discharges) by ward."""
    tables = Tables(spark, data_dir)
    patient_days = facts.patient_days(tables, period)
    discharges = facts.load_ward_discharges(tables, period)
    return beds.stay_length_by_ward(patient_days, discharges)


def stay_length_by_department(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return monthly average length of stay by program and department.

    Averages are reported both overall and by paying class.
    """
    tables = Tables(spark, data_dir)
    patient_days = facts.load_classified_patient_days(tables, period)
    return beds.stay_length_by_department(
        patient_days, facts.load_classified_discharges(tables, period)
    )


def ward_daily_dashboard(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return patient days, beds and discharges by ward and day, with month-to-date ratios."""
    tables = Tables(spark, data_dir)
    patient_days = facts.patient_days(tables, period)
    bed_days = facts.load_classified_bed_days(tables, period)
    return beds.ward_daily_dashboard(
        patient_days, bed_days, facts.load_ward_discharges(tables, period), period
    )
