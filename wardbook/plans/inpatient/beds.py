"""Reports on beds in service, occupancy and average length of stay (ALOS).

Each ratio unions its two fact tables and aggregates them in one crosstab. Cells and totals therefore
include wards present on only one side, with null for the missing measure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.clock import month_start
from wardbook.functions.ratios import one_decimal_ratio, format_percent, integer_ratio
from wardbook.operators.crosstab import (
    MONTH,
    CrosstabSheets,
    aggregate_non_null_cells,
    crosstab,
    group_with_margins,
    union_by_name,
    sum_by,
    sum_exprs,
    total_over,
)
from wardbook.operators.grids import fill_missing_days, fill_missing_months
from wardbook.period import Period

BED_SHEETS = CrosstabSheets(["label"], {"class": ["class"], "ward": ["ward"]})
STAY_SHEETS = CrosstabSheets(
    ["program", "dept_name", "class_abc"],
    {
        "dept": ["program", "dept_name", None],
        "class": ["program", "dept_name", "class_abc"],
    },
)


def beds_in_service(bed_days: DataFrame) -> DataFrame:
    """Report monthly bed days and average beds in service, by class and by ward.

    Averages cover all calendar days, including unreported ones. Totals sum the rounded averages.
    """
    partial_sums = BED_SHEETS.partial_sums(bed_days, ["bed_days"])
    cells = sum_by(partial_sums, ["sheet", "label", MONTH], ["bed_days"])
    calendar_days = F.dayofmonth(F.last_day(F.col(MONTH).cast("date")))
    averaged = cells.withColumn("avg_beds", integer_ratio("bed_days", calendar_days))
    report = BED_SHEETS.totals(averaged, ["bed_days", "avg_beds"])
    return report.withColumn("avg_beds", F.when(F.isnotnull(MONTH), F.col("avg_beds")))


def occupancy_by_ward(patient_days: DataFrame, bed_days: DataFrame) -> DataFrame:
    return crosstab(
        union_by_name(patient_days, bed_days), ["ward"], ["patient_days", "bed_days"]
    ).withColumns(
        {
            "occupancy": F.try_divide("patient_days", "bed_days"),
            "occupancy_text": F.coalesce(
                format_percent("patient_days", "bed_days"), F.lit("")
            ),
        }
    )


def occupancy_by_class(
    patient_days: DataFrame, bed_days: DataFrame, period: Period
) -> DataFrame:
    """Report occupancy for every bed class in each month that has patient days.

    A class with beds shows 0 instead of null if it has no patient days in the whole period, or if
    no bed data at all was reported that month.
    """
    category = F.col("accom_category")
    bed_class = F.when(category == "HD", "ICU").when(category == "OTHER", "Classless")
    combined = union_by_name(
        patient_days.withColumn("bed_class", bed_class.otherwise(category)),
        bed_days.withColumnRenamed("class", "bed_class"),
    )
    measures = ["patient_days", "bed_days"]
    cells = fill_missing_months(
        aggregate_non_null_cells(combined, ["bed_class", MONTH], measures),
        period,
        measures,
    )
    totals = {
        "class_days": total_over("patient_days", MONTH, "bed_class"),
        "class_beds": total_over("bed_days", MONTH, "bed_class"),
        "month_days": total_over("patient_days", "bed_class", MONTH),
        "month_beds": total_over("bed_days", "bed_class", MONTH),
    }
    default_to_zero = F.isnotnull("class_beds") & (
        F.isnull("class_days") | F.isnull("month_beds")
    )
    occupancy = F.when(default_to_zero, 0.0).otherwise(F.try_divide(*measures))
    return (
        group_with_margins(cells, ["bed_class"], [MONTH])
        .agg(*sum_exprs(measures))
        .withColumns(totals)
        .filter(F.isnotnull("month_days") | F.isnull(MONTH))
        .select("bed_class", MONTH, *measures, occupancy.alias("occupancy"))
    )


def stay_length_by_ward(patient_days: DataFrame, discharges: DataFrame) -> DataFrame:
    report = crosstab(
        union_by_name(patient_days, discharges),
        ["ward"],
        ["patient_days", "discharges"],
    )
    return report.withColumn("alos", one_decimal_ratio("patient_days", "discharges"))


def stay_length_by_department(
    patient_days: DataFrame, discharges: DataFrame
) -> DataFrame:
    report = STAY_SHEETS.crosstab(
        union_by_name(patient_days, discharges), ["patient_days", "discharges"]
    )
    return report.withColumn("alos", one_decimal_ratio("patient_days", "discharges"))


def ward_daily_dashboard(
    patient_days: DataFrame, bed_days: DataFrame, discharges: DataFrame, period: Period
) -> DataFrame:
    measures = ["patient_days", "bed_days", "discharges"]
    activity = union_by_name(
        patient_days,
        bed_days.withColumnRenamed("msg_date", "stay_date"),
        discharges.withColumnRenamed("disch_date", "stay_date"),
    )
    cells = aggregate_non_null_cells(activity, ["ward", "stay_date"], measures)
    mtd_window = Window.partitionBy("ward", month_start("stay_date")).orderBy(
        "stay_date"
    )
    patient_days_mtd, bed_days_mtd, discharges_mtd = (
        F.sum(measure).over(mtd_window) for measure in measures
    )
    return fill_missing_days(
        cells, ["ward"], "stay_date", period, measures
    ).withColumns(
        {
            "occupancy_mtd": F.try_divide(patient_days_mtd, bed_days_mtd),
            "alos_mtd": F.try_divide(patient_days_mtd, discharges_mtd),
        }
    )
