"""Named data-quality queries. They cover all dates because historical rows can be corrected."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.ambulatory_rules import RELATED_DEPARTMENTS
from wardbook.operators.crosstab import MONTH, union_by_name
from wardbook.period import DEFAULT_RUN_DATE, Period
from wardbook.plans.ingest import refresh
from wardbook.plans.quality import audits, case_lists, discharge_referrals, records
from wardbook.plans.quality.verification_log import VerificationLog, findings
from wardbook.sources.reports import publish
from wardbook.sources.schemas import FEEDS
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize_summary, new_work_path

INPATIENT_TABLES = ("admissions", "discharges", "inflight")


def null_column_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly null counts for the columns of the inpatient feeds."""
    tables = Tables(spark, data_dir)
    null_counts = union_by_name(
        *(audits.count_nulls(tables.read(table), table) for table in INPATIENT_TABLES)
    )
    report_dir = output_dir or new_work_path(spark, "audits")
    return publish({"null_columns": null_counts}, report_dir, run_date.isoformat())[
        "null_columns"
    ]


def unmapped_code_audit(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Return codes missing from the lookup workbook, whose rows are silently dropped from reports.

    Also publishes the workbook's duplicate codes.
    """
    tables = Tables(spark, data_dir)
    reports = {"repeated_codes": audits.repeated_codes(tables.read("code_maps"))}
    publish(reports, output_dir or new_work_path(spark, "audits"), run_date.isoformat())
    return audits.find_unmapped_codes(tables)


def repeated_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookup workbook's duplicate codes and their labels, flagging the active entry."""
    return audits.repeated_codes(Tables(spark, data_dir).read("code_maps"))


def census_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile discharged cases against the census and admissions.

    Returns cases with missing, duplicate or out-of-range census nights, or without exactly one
    admission row.
    """
    tables = Tables(spark, data_dir)
    return audits.find_census_discrepancies(
        tables.read("discharges"), tables.read("inflight"), tables.read("admissions")
    )


def discharge_record_mismatches(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish cases with mismatched discharge and admission records for manual review."""
    report_name = "discharge_mismatches"
    tables = Tables(spark, data_dir)
    cases = records.discharge_mismatches(
        tables.read("discharges"), tables.read("admissions")
    )
    report_dir = output_dir or new_work_path(spark, "audits")
    return publish({report_name: cases}, report_dir, run_date.isoformat())[report_name]


def bed_history_gaps(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each site's bed history gaps and the number of days with an email to backfill from."""
    tables = Tables(spark, data_dir)
    history = tables.read("bed_status")
    messages = tables.read("bed_messages")
    return records.bed_history_gaps(history, messages, run_date)


def irregularity_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish cases with nights in a day ward or a referral type inconsistent with the referrer."""
    cases = case_lists.irregularities(Tables(spark, data_dir))
    report_dir = output_dir or new_work_path(spark, "audits")
    return publish({"irregularities": cases}, report_dir, run_date.isoformat())[
        "irregularities"
    ]


def irregularity_check(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    related: Mapping[str, Sequence[str]] = RELATED_DEPARTMENTS,
) -> DataFrame:
    """Run all irregularity rules against the current stores and update the verification log."""
    log = VerificationLog(spark, output_dir or new_work_path(spark, "audits"))
    current_findings = findings(
        Tables(spark, data_dir), Period.before(run_date), related
    )
    return log.record(current_findings, run_date.isoformat())


def irregularity_log(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    related: Mapping[str, Sequence[str]] = RELATED_DEPARTMENTS,
) -> DataFrame:
    """Load all extracts and log each irregularity as new, open or cleared.

    If the log does not exist yet, a baseline check is recorded before loading.
    """
    tables = Tables(spark, data_dir)
    period = Period.before(run_date)
    log = VerificationLog(spark, output_dir or new_work_path(spark, "state"))
    if not log.exists():
        log.record(findings(tables, period, related), "before loading")
    feeds = [FEEDS["inflight"], FEEDS["surgeries"], FEEDS["soc"]]
    stores = refresh.replay_archive(tables, feeds, log.folder)
    run_label = ", ".join(
        f"{store.feed.name} run {store.finished_run()}" for store in stores
    )
    return log.record(
        findings(refresh.override_tables_with_stores(tables, stores), period, related),
        run_label,
    )


def discharge_referral_checks(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish discharges with a suspect referral type and discharges to mental-health care."""
    tables = Tables(spark, data_dir)
    discharges = tables.read(
        "discharges", optional=discharge_referrals.OPTIONAL_COLUMNS
    )
    results = materialize_summary(
        discharge_referrals.validate_referrals(discharges, tables.code_maps)
    )
    is_finance = F.col("check") == discharge_referrals.FINANCE
    reports = {
        "discharge_referral_mismatches": results.filter(is_finance).drop("check"),
        # Omit the reason: the survey team only needs to know which cases to exclude.
        "discharge_survey_exclusions": results.filter(~is_finance)[
            MONTH, "case_no"
        ].distinct(),
    }
    publish(reports, output_dir or new_work_path(spark, "audits"), run_date.isoformat())
    return results


def feedback_exclusion_list(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish monthly feedback survey exclusions: police, court and mental-health cases."""
    name = "feedback_exclusions"
    cases = case_lists.feedback_exclusions(Tables(spark, data_dir))
    report_dir = output_dir or new_work_path(spark, "audits")
    return publish({name: cases}, report_dir, run_date.isoformat(), {name: MONTH})[name]
