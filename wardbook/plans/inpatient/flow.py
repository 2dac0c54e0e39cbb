"""Admission, discharge and patient day volume reports for wards, pharmacy and finance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import inpatient_rules as rules
from wardbook.functions.clock import month_start
from wardbook.operators.crosstab import (
    MONTH,
    CrosstabSheets,
    crosstab,
    totals_last_order,
    pivot_to_wide,
)
from wardbook.operators.ranking import add_summary_row_numbers
from wardbook.period import Period
from wardbook.sources.csv_files import export_csv

ADMISSION_SHEETS = CrosstabSheets(
    ["label"], {"ward": ["ward"], "paying": ["paying_status"]}
)
DISCHARGE_SHEETS = CrosstabSheets(
    ["label"], {"ward": ["ward"], "within_24h": ["ward"], "outcome": ["later_outcome"]}
)
FINANCE_DISCHARGE_SHEETS = CrosstabSheets(
    ["program", "dept_name", "resident_type", "detail"],
    {
        "dept": ["program", "dept_name", None, None],
        "class": ["program", "dept_name", None, "class_abc"],
        "resident": [None, "dept_name", "resident_type", "class_abc"],
        "care": ["program", "dept_name", None, "care_class"],
        "referral": ["program", "dept_name", None, "referral_group"],
    },
)
FINANCE_DAY_SHEETS = CrosstabSheets(
    ["program", "dept_name", "patient_class"],
    {
        "dept": ["program", "dept_name", None],
        "class": ["program", "dept_name", "class_abc"],
        "care": ["program", "dept_name", "care_class"],
    },
)
CASE_LIST_COLUMNS = "case_no c adm_date adm_time adm_cls adm_nrs_ou disch_date disch_time current_ward".split()


def export_case_list(
    admissions: DataFrame, month: Period, output_dir: str
) -> DataFrame:
    """Write the month's completed emergency and elective stays to CSV and return them."""
    is_eligible = rules.is_emergency_or_elective() & rules.is_inpatient_ward(
        "disch_nrs_ou"
    )
    cases = admissions.filter(month.covers("adm_date") & is_eligible).select(
        *CASE_LIST_COLUMNS
    )
    path = f"{output_dir}/admission_case_list/period={month.label}"
    return export_csv(cases, path, replace=True)


def admissions_by_ward_and_payer(admissions: DataFrame) -> DataFrame:
    return ADMISSION_SHEETS.crosstab(admissions, ["admissions"])


def admissions_by_admit_type(admissions: DataFrame) -> DataFrame:
    header_cols = [MONTH, "admit_type", "admit_sub_type"]
    eligible_df = admissions.filter(rules.is_emergency_or_elective())
    return crosstab(eligible_df, ["dept_name"], ["admissions"], header_cols)


def discharges_by_ward_and_outcome(discharges: DataFrame) -> DataFrame:
    """Count all discharges by ward, those within 24 hours by ward, and the rest by outcome.

    A ward that has discharges, but none within 24 hours, shows 0 on the ``within_24h`` sheet.
    """
    is_within_24h = F.col("within_24h")
    classified_df = discharges.withColumns(
        {
            "early": F.when(is_within_24h, F.col("discharges")).otherwise(0),
            "later_outcome": F.when(~is_within_24h, F.col("discharge_type_text")),
        }
    )
    report = DISCHARGE_SHEETS.crosstab(classified_df, ["discharges", "early"])
    count_expr = F.when(F.col("sheet") == "within_24h", F.col("early")).otherwise(
        F.col("discharges")
    )
    return report.withColumn("discharges", count_expr).drop("early")


def finance_discharges(discharges: DataFrame) -> DataFrame:
    return FINANCE_DISCHARGE_SHEETS.crosstab(discharges, ["discharges"])


def finance_patient_days(patient_days: DataFrame) -> DataFrame:
    return FINANCE_DAY_SHEETS.crosstab(patient_days, ["patient_days"])


def discharges_by_doctor(discharges: DataFrame) -> DataFrame:
    renamed_df = discharges.withColumnRenamed("discharge_physician_name", "doctor")
    return crosstab(renamed_df, ["doctor"], ["discharges"])


def patient_days_by_ward(patient_days: DataFrame) -> DataFrame:
    return crosstab(patient_days, ["ward"], ["patient_days"])


def patient_days_by_ward_wide(patient_days: DataFrame, period: Period) -> DataFrame:
    """Pivot patient days by ward to one column per month, with numbered rows and the total last.

    Columns are named by calendar month, e.g. ``m01`` for January. For periods longer than twelve
    months the name includes the year, e.g. ``m2021_01``.
    """
    label_slice = slice(None) if len(period.months) > 12 else slice(-2, None)
    month_cols = {
        month: f"m{month[label_slice].replace('-', '_')}" for month in period.months
    }
    report = patient_days_by_ward(patient_days)
    wide_df = pivot_to_wide(
        report, ["ward"], "patient_days", {**month_cols, None: "total"}
    )
    numbered_df = add_summary_row_numbers(
        wide_df, patient_days, totals_last_order(["ward"]), "position"
    )
    return numbered_df.select(F.col("position").cast("int"), *wide_df.columns)


def daily_counts(
    df: DataFrame, date_col: str, ward_col: str, count_col: str | None = None
) -> DataFrame:
    """Count rows by ward and day of month, with separate totals for each month.

    For pre-aggregated input, pass ``count_col`` to sum that column instead of counting rows.
    """
    daily_df = df.select(
        month_start(date_col).alias(MONTH),
        F.col(ward_col).alias("ward"),
        F.dayofmonth(date_col).alias("day"),
        (F.col(count_col) if count_col else F.lit(1)).alias("row_count"),
    )
    return crosstab(daily_df, ["ward"], ["row_count"], ["day"], within=[MONTH])
