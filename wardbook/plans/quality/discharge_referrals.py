"""Validation of the referral source and destination of inpatient discharges.

Finance classifies discharges by keywords in the referrer's name, so a misspelled name, or a
hospital whose name lacks the keyword, is assigned to the wrong report line. The finance check
compares that classification with the lookup workbook. The survey check flags patients discharged
to mental-health care, who must be excluded from the experience survey.

Some hospitals' discharge tables also record the ``referral_type`` as entered and the
``post_discharge_hospital``. Both columns are checked when present.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import inpatient_rules as rules
from wardbook.functions.clock import month_label
from wardbook.functions.text import contains_any
from wardbook.operators.crosstab import MONTH
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.schemas import columns

OPTIONAL_COLUMNS = columns("referral_type post_discharge_hospital")
FINANCE, SURVEY = "finance", "survey_exclusion"

# Hospital referral types in the lookup workbook, and keywords that identify mental-health care.
HOSPITAL_TYPES = ("Public Hospital", "Pte Hospital")
MENTAL_HEALTH_KEYWORDS = ("mental health", "psychiatr")


def _normalize_name(column: str) -> Column:
    return F.lower(F.trim(column))


def _build_finding(
    check: str, reason: Column, actual: Column, expected: Column
) -> Column:
    fields = {
        "check": F.lit(check),
        "reason": reason,
        "found": actual,
        "expected": expected,
    }
    return F.struct(
        *(value.cast("string").alias(name) for name, value in fields.items())
    )


def _join_referrer_lookup(discharges: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Add ``proper_name`` and ``usual_type``, joining on the trimmed, lowercased referrer name."""
    entries = code_maps.entries.filter(F.col("map_name") == "usual_type")
    lookup = entries.groupBy(_normalize_name("code").alias("_referrer")).agg(
        F.min_by("code", "entry_no").alias("proper_name"),
        F.min_by("label", "entry_no").alias("usual_type"),
    )
    normalized = discharges.withColumn(
        "_referrer", _normalize_name("referring_hospital_text")
    )
    return normalized.join(lookup, "_referrer", "left")


def _check_finance_line() -> Column:
    actual = rules.discharge_referral_group()
    by_name = rules.discharge_referral_group("proper_name")
    by_type = F.when(F.col("usual_type").isin(*HOSPITAL_TYPES), rules.OTHER_HOSPITALS)
    has_own_line = ~by_name.isin(rules.OTHER_HOSPITALS, rules.OTHER_REFERRERS)
    expected = F.coalesce(
        F.when(has_own_line, by_name), by_type, F.lit(rules.OTHER_REFERRERS)
    )
    reason = (
        F.when(F.isnull("referring_hospital_text"), "no_referrer")
        .when(F.isnull("usual_type"), "unknown_referrer")
        .when((actual != expected) & (by_name == expected), "misspelt_referrer")
        .when(actual != expected, "misleading_name")
    )
    return _build_finding(
        FINANCE, reason, actual, F.when(F.isnotnull("usual_type"), expected)
    )


def _check_referral_type() -> Column:
    actual = F.col("referral_type")
    expected = F.col("usual_type")
    return _build_finding(
        FINANCE, F.when(actual != expected, "type_mismatch"), actual, expected
    )


def _check_mental_health_care() -> Column:
    """Flag discharges to mental-health care.

    If no destination is recorded, a surviving patient referred from mental-health care is assumed
    to return there.
    """

    def has_mental_health_keyword(column: str) -> Column:
        return contains_any(F.lower(column), MENTAL_HEALTH_KEYWORDS)

    may_return = F.isnull("post_discharge_hospital") & ~rules.is_death()
    reason = (
        F.when(has_mental_health_keyword("post_discharge_hospital"), "destination")
        .when(has_mental_health_keyword("discharge_type_text"), "outcome")
        .when(
            has_mental_health_keyword("referring_hospital_text") & may_return,
            "referrer",
        )
    )
    destination = F.coalesce("post_discharge_hospital", "discharge_type_text")
    return _build_finding(SURVEY, reason, destination, F.lit(None))


def validate_referrals(discharges: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Return findings by ``check``, month, case and ``reason``, with ``found`` and ``expected``.

    ``discharges`` must include ``OPTIONAL_COLUMNS``. It is scanned once, and only the findings are
    shuffled. Planned, undated and day-patient discharges are skipped.
    """
    eligible = discharges.filter(
        rules.is_inpatient("disch_status") & F.isnotnull("disch_date")
    )
    results = _join_referrer_lookup(eligible, code_maps).select(
        F.inline(
            F.array(
                _check_finance_line(),
                _check_referral_type(),
                _check_mental_health_care(),
            )
        ),
        month_label("disch_date").alias(MONTH),
        "case_no",
        F.col("referring_hospital_text").alias("referrer"),
    )
    group_keys = ["check", MONTH, "case_no", "reason", "referrer", "found", "expected"]
    return (
        results.dropna(subset="reason")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("row_count"))
    )
