"""Cases that violate the hospital's data rules, and cases excluded from feedback surveys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label
from wardbook.functions.inpatient_rules import DAY_WARDS, PLANNED
from wardbook.functions.text import is_not_in
from wardbook.operators.crosstab import MONTH, union_by_name
from wardbook.sources.schemas import FEEDS
from wardbook.sources.tables import Tables

# Urgent-care outcomes where the patient is discharged into custody.
CUSTODY_OUTCOMES = ("Discharge to Police", "Discharge to Prison", "Discharge to DRC")
EXCLUSION_REASONS = ("arrival", "clinician", "custody", "referrer")


def find_irregular_rows(tables: Tables) -> DataFrame:
    day_ward_census = tables.read("inflight").filter(F.col("ward").isin(*DAY_WARDS))
    day_ward_violations = day_ward_census.select(
        F.lit("census_in_day_ward").alias("rule"),
        "case_no",
        F.col("ward").alias("found"),
        F.col("inflight_date").alias("day"),
    )
    visits = tables.read("soc_visits").filter(is_not_in("status", PLANNED))
    referrals = tables.code_maps.with_labels(
        visits, "referral_hospital", "usual_type"
    ).select(
        F.lit("referral_mismatch").alias("rule"),
        "case_no",
        F.col("referral_type").alias("found"),
        F.col("usual_type").alias("expected"),
        F.col("visit_date").alias("day"),
    )
    return union_by_name(
        day_ward_violations, referrals.filter(F.col("found") != F.col("expected"))
    )


def irregularities(tables: Tables) -> DataFrame:
    violations = find_irregular_rows(tables)
    return violations.groupBy("rule", "case_no", "found", "expected").agg(
        F.count("*").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def _select_flagged_rows(df: DataFrame, feed: str, **conditions: Column) -> DataFrame:
    date_col = FEEDS[feed].event_date
    is_flagged = F.array_contains(F.array(*conditions.values()), True)
    return df.filter(F.isnotnull(date_col) & is_flagged).select(
        F.lit(feed).alias("feed"),
        "case_no",
        month_label(date_col).alias(MONTH),
        *(condition.alias(reason) for reason, condition in conditions.items()),
    )


def feedback_exclusions(tables: Tables) -> DataFrame:
    code_maps = tables.code_maps

    def read_with_referrer_flag(
        table: str, referrer_col: str = "referral_hospital"
    ) -> DataFrame:
        return code_maps.with_membership(
            tables.read(table), referrer_col, "sensitive_referrer"
        )

    has_sensitive_referrer = F.col("sensitive_referrer")
    visits = code_maps.with_membership(
        read_with_referrer_flag("soc_visits"), "attn_mcr", "psychiatrist"
    )
    is_psychologist = F.col("attn_mcr").startswith("LPSY")
    flagged = union_by_name(
        _select_flagged_rows(
            read_with_referrer_flag("ucc_visits"),
            "ucc",
            arrival=F.col("arrival_mode") == "Police Vehicle",
            custody=F.col("case_end_type").isin(*CUSTODY_OUTCOMES),
            referrer=has_sensitive_referrer,
        ),
        _select_flagged_rows(
            visits.filter(is_not_in("status", PLANNED)),
            "soc",
            clinician=F.col("psychiatrist") | is_psychologist,
            referrer=has_sensitive_referrer,
        ),
        _select_flagged_rows(
            read_with_referrer_flag("admissions", "ref_hosp_1").filter(
                is_not_in("adm_status", PLANNED)
            ),
            "admissions",
            referrer=has_sensitive_referrer,
        ),
    )
    reasons = F.array(
        *(F.when(F.bool_or(reason), reason) for reason in EXCLUSION_REASONS)
    )
    return flagged.groupBy("feed", "case_no", MONTH).agg(
        F.array_compact(reasons).alias("reasons")
    )
