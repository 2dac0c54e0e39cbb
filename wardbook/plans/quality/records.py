"""Checks for mismatches and gaps in the stored records."""

from __future__ import annotations

import string
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label
from wardbook.operators.crosstab import MONTH, union_by_name, sum_by
from wardbook.operators.joins import join_summary
from wardbook.operators.ranking import deduplicate_by_key

# Maps each discharge column to the equivalent admission column.
PAIRED_FIELDS = {
    "adm_date": "adm_date",
    "disch_date": "disch_date",
    "adm_type": "adm_type",
    "referring_hospital_text": "ref_hosp_1",
    "ext_pat_no": "ext_pat_id",
    "disch_class": "disch_cls",
    "dept_ou": "disch_dept_ou",
    "nrs_ou": "disch_nrs_ou",
}


def _normalize_text(column: str) -> Column:
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)


def discharge_mismatches(discharges: DataFrame, admissions: DataFrame) -> DataFrame:
    """Return admission values that differ from the case's first-loaded discharge row.

    A mismatch is classified as ``spelling`` if the values differ only in leading or trailing
    spaces or ASCII letter case, and as ``conflict`` otherwise. Nulls never count as mismatches.
    """
    first_discharges = deduplicate_by_key(discharges, ["case_no"], "load_seq").select(
        "case_no",
        F.struct(*PAIRED_FIELDS).alias("discharge"),
        month_label("disch_date").alias(MONTH),
    )
    value_pairs = (
        F.struct(
            F.lit(discharge_col).alias("field"),
            F.col(admission_col).cast("string").alias("admission_value"),
            F.col("discharge")[discharge_col].cast("string").alias("discharge_value"),
        )
        for discharge_col, admission_col in PAIRED_FIELDS.items()
    )
    is_normalized_match = _normalize_text("admission_value") == _normalize_text(
        "discharge_value"
    )
    kind = F.when(is_normalized_match, "spelling").otherwise("conflict").alias("kind")
    return (
        join_summary(admissions, first_discharges, ["case_no"])
        .select("case_no", F.inline(F.array(*value_pairs)), MONTH)
        .filter(F.col("admission_value") != F.col("discharge_value"))
        .distinct()
        .select("case_no", "field", "admission_value", "discharge_value", kind, MONTH)
    )


def bed_history_gaps(
    history: DataFrame, messages: DataFrame, run_date: date
) -> DataFrame:
    """Return each range of consecutive days before ``run_date`` with no bed report for a site.

    Both inputs are first aggregated by site and day, so each window partition has at most one row
    per calendar day. Gaps start after a reported day and are computed without generating rows for
    the missing dates.
    """
    reports = history.filter(F.col("rep_index") == 0).select(
        "site_id", "msg_date", "bis"
    )
    emails = messages.filter(F.isnotnull("body")).select(
        "site_id", F.col("sent_at").cast("date").alias("msg_date")
    )
    events = union_by_name(reports, emails).filter(F.col("msg_date") < run_date)
    daily_totals = sum_by(events, ["site_id", "msg_date"], ["bis"])

    # Each row between two reported days is a missing day that has an email.
    window = Window.partitionBy("site_id").orderBy("msg_date")
    end_row = F.count("*").over(Window.partitionBy("site_id")) + 1
    numbered = daily_totals.withColumns(
        {"row": F.row_number().over(window), "beyond": end_row}
    )
    next_report_date = F.coalesce(F.lead("msg_date").over(window), F.lit(run_date))
    missing_days = F.datediff(next_report_date, "msg_date") - 1
    gaps = numbered.filter(F.isnotnull("bis")).select(
        "site_id",
        F.date_add("msg_date", 1).alias("first_date"),
        F.date_sub(next_report_date, 1).alias("last_date"),
        missing_days.alias("missing_days"),
        F.col("bis").alias("beds_before"),
        (F.col("bis") * missing_days).alias("missing_bed_days"),
        (F.coalesce(F.lead("row").over(window), "beyond") - F.col("row") - 1).alias(
            "mail_days"
        ),
    )
    return gaps.filter(F.col("missing_days") > 0)
