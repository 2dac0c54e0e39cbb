"""Form F42: waiting time in days from booking to elective surgery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ambulatory_rules import specialty
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.period import Period
from wardbook.sources.reports import publish
from wardbook.workspace import materialize

QUARTER_KEY = ["year", "quarter"]
STATUS_REPORTED = "reported"


def build_elective_cases(
    surgeries: DataFrame, bookings: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return one row per case with a booking and a surgery, with ``status`` and ``wait_days``.

    The wait runs from the earliest booking to the earliest procedure, so rebooking never resets it.
    That procedure's date determines the reporting period. A case is ``excluded`` if its latest
    booking entry has an exclusion reason from the checking team. Otherwise, it is ``invalid`` if it
    was not booked on or before the procedure date.
    """
    booking_summary = bookings.groupBy("case_no").agg(
        F.min("booking_date").alias("booking_date"),
        F.max_by("exclusion_reason", "booking_id").alias("exclusion_reason"),
    )
    dated_surgeries = surgeries.filter(F.isnotnull("operation_date"))
    first_surgeries = deduplicate_by_key(
        dated_surgeries, ["case_no"], "operation_date", "load_seq"
    )
    if period:
        first_surgeries = first_surgeries.filter(period.covers("operation_date"))
    wait_days = F.datediff("operation_date", "booking_date")
    status = F.when(F.isnotnull("exclusion_reason"), "excluded").when(
        wait_days >= 0, STATUS_REPORTED
    )
    return first_surgeries.join(booking_summary, "case_no").select(
        "case_no",
        F.year("operation_date").alias("year"),
        F.quarter("operation_date").alias("quarter"),
        specialty().alias("specialty"),
        "booking_date",
        "operation_date",
        "exclusion_reason",
        status.otherwise("invalid").alias("status"),
        F.when(status == STATUS_REPORTED, wait_days).alias("wait_days"),
    )


def compute_quarterly_percentiles(cases: DataFrame) -> DataFrame:
    """Compute exact, interpolated wait percentiles per quarter.

    Uses a histogram of ``wait_days``, which stays small regardless of the number of cases.
    """
    histogram = cases.groupBy(*QUARTER_KEY, "wait_days").agg(
        F.count("wait_days").alias("cases")
    )
    quantiles = {"p50_days": 0.5, "p95_days": 0.95}
    return histogram.groupBy(*QUARTER_KEY).agg(
        F.sum("cases").alias("quarter_cases"),
        *(
            F.percentile("wait_days", p, F.col("cases")).alias(name)
            for name, p in quantiles.items()
        ),
    )


def publish_surgery_wait_report(
    cases: DataFrame, output_dir: str, stamp: str
) -> DataFrame:
    """Publish each quarter's cases and percentiles, plus the cases that need manual verification.

    Returns all rows from ``build_elective_cases``, joined to their quarter's statistics.
    """
    cases = materialize(cases)
    is_reported = F.col("status") == STATUS_REPORTED
    reported_cases = cases.filter(is_reported).drop("status", "exclusion_reason")
    reports = {
        "form_f42_cases": reported_cases.withColumn(
            "return_for", F.concat_ws("-Q", *QUARTER_KEY)
        ),
        "form_f42_percentiles": compute_quarterly_percentiles(cases),
        "form_f42_to_verify": cases.filter(~is_reported).drop("wait_days"),
    }
    published = publish(
        reports, output_dir, stamp, split_by={"form_f42_cases": "return_for"}
    )
    quarterly_stats = published["form_f42_percentiles"]
    return cases.join(quarterly_stats, QUARTER_KEY).select(
        *cases.columns, *quarterly_stats.drop(*QUARTER_KEY).columns
    )
