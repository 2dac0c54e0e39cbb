"""Named queries for patient-level indicators."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardbook.period import DEFAULT_RUN_DATE, Period
from wardbook.plans.ambulatory.facts import load_attended_visits
from wardbook.plans.scorecard import followup, new_patients, patients
from wardbook.sources.tables import Tables
from wardbook.workspace import new_work_path

HALF_YEARLY_RUN_DATES = (date(2021, 7, 15), DEFAULT_RUN_DATE)
THREE_YEAR_PERIOD = Period.before(DEFAULT_RUN_DATE, months=36)


def followup_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    restrict_numerator: bool = False,
) -> DataFrame:
    """Publish the quarterly follow-up rate for medical and geriatric discharges.

    Both attended and planned visits count. The master list persists across runs in ``output_dir``,
    alongside the published results.
    """
    report_dir = output_dir or new_work_path(spark, "followup")
    master = followup.open_master_list(spark, f"{report_dir}/followup_master")
    tables = Tables(spark, data_dir).with_planned_visits()
    return followup.publish_scorecard(
        tables, run_date, master, report_dir, restrict_numerator
    )


def followup_master_update(
    spark: SparkSession,
    data_dir: str,
    run_dates: Sequence[date] = HALF_YEARLY_RUN_DATES,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally build and return the append-only master list of followed-up cases.

    Earlier runs are replayed using only records dated before their run date. The final run has no
    end date, so it also includes future planned visits.
    """
    report_dir = output_dir or new_work_path(spark, "followup")
    master = followup.open_master_list(spark, f"{report_dir}/followup_master")
    tables = Tables(spark, data_dir).with_planned_visits()
    for run_no, run_date in enumerate(run_dates, 1):
        end = run_date - timedelta(days=1) if run_no < len(run_dates) else None
        run_period = Period(followup.get_look_back_period(run_date).start, end)
        followup.update_master(master, tables, run_period, run_no)
    return master.read()


def new_patients_by_quarter(
    spark: SparkSession, data_dir: str, period: Period = THREE_YEAR_PERIOD
) -> DataFrame:
    """Count new patients by program and quarter, with a one-year look-back."""
    return new_patients.new_patients_by_quarter(Tables(spark, data_dir), period)


def new_patients_custom_window(
    spark: SparkSession,
    data_dir: str,
    start: str | None = "01/2018",
    end: str = "11/2021",
) -> DataFrame:
    """Count new patients by program in the ``end`` month's quarter, looking back to ``start``."""
    period = Period.of_months(start, end)
    return new_patients.count_new_patients_in_last_quarter(
        Tables(spark, data_dir), period
    )


def readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day emergency readmission rate by department and month."""
    tables = Tables(spark, data_dir)
    return patients.readmission_rate(
        tables.read("discharges"), tables.read("admissions")
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Estimate distinct patients for each clinic program by quarter, by year and overall."""
    return patients.estimate_distinct_patients(
        load_attended_visits(Tables(spark, data_dir), period)
    )


def link_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient IDs that belong to the same person.

    ID changes inflate new patient counts and leave follow-ups unmatched.
    """
    return patients.link_patient_ids(
        patients.get_case_patient_pairs(Tables(spark, data_dir))
    )
