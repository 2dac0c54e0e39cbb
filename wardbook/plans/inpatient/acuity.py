"""Patient days by acuity level.

Average length of stay (ALOS) here is patient days per distinct case, because a case can span several
levels but is discharged from only one. Other reports use patient days per discharge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label
from wardbook.functions.ratios import one_decimal_ratio, format_percent
from wardbook.operators.crosstab import (
    MONTH,
    group_by_levels,
    group_with_margins,
    sum_by,
    sum_exprs,
    total_over,
)
from wardbook.operators.grids import fill_missing_months
from wardbook.period import Period


def _with_share_and_alos(report: DataFrame) -> DataFrame:
    is_total = F.isnull("acuity") | F.isnull(MONTH)
    return report.withColumn(
        "all_days", total_over("patient_days", "acuity", MONTH)
    ).withColumns(
        {
            "share": F.try_divide("patient_days", "all_days"),
            "alos": F.when(~is_total, one_decimal_ratio("patient_days", "cases")),
        }
    )


def acuity_mix(patient_days: DataFrame) -> DataFrame:
    """Report patient days, cases, share and ALOS by acuity and month.

    Distinct cases are recounted for each total, because a case can appear in several cells.
    """
    stays = sum_by(patient_days, ["acuity", MONTH, "case_no"], ["patient_days"]).dropna(
        subset=["acuity"]
    )
    report = group_with_margins(stays, ["acuity"], [MONTH]).agg(
        *sum_exprs(["patient_days"]), F.count_distinct("case_no").alias("cases")
    )
    return _with_share_and_alos(report).select(
        "acuity",
        month_label(MONTH).alias(MONTH),
        "patient_days",
        "cases",
        "share",
        format_percent("patient_days", "all_days").alias("share_text"),
        "alos",
    )


def acuity_by_department(patient_days: DataFrame, period: Period) -> DataFrame:
    """Report patient days, share and ALOS by acuity, department and month.

    Subtotals sum the department case counts, so a transferred case counts once per department.
    """
    dimensions = ["acuity", "dept_name"]
    measures = ["patient_days", "cases"]
    cells = (
        patient_days.groupBy(*dimensions, MONTH)
        .agg(*sum_exprs(["patient_days"]), F.count_distinct("case_no").alias("cases"))
        .dropna(subset=dimensions)
        .withColumn(MONTH, month_label(MONTH))
    )
    grouping_sets = [
        [*keys, *month]
        for keys in (dimensions, ["acuity"], [])
        for month in ([MONTH], [])
    ]
    grouped = group_by_levels(
        fill_missing_months(cells, period, measures),
        grouping_sets,
        [*dimensions, MONTH],
    )
    return (
        _with_share_and_alos(
            grouped.agg(*sum_exprs(measures)).fillna(0, ["patient_days"])
        )
        .filter(F.col("all_days") > 0)
        .select(*dimensions, MONTH, "patient_days", "share", "alos")
    )
