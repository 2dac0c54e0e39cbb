"""Incremental load of the beds-in-service history from the bed desk's daily emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label
from wardbook.operators.joins import join_summary
from wardbook.sources.bed_mails import MailLayout, parse_bed_lines, extract_table_text
from wardbook.sources.csv_log import CsvLog
from wardbook.sources.month_buckets import BUCKET_COLUMN, MonthBuckets
from wardbook.sources.state import BED_HISTORY_SCHEMA, MAIL_LINE_SCHEMA, bed_history

SITE_DAY_KEY = ["site_id", "msg_date"]


def open_history(
    spark: SparkSession, folder: str, seed_df: DataFrame | None = None
) -> CsvLog:
    """Open the bed history in ``folder``, initializing it from ``seed_df`` if it does not exist."""
    history = bed_history(spark, folder)
    if seed_df is not None and not history.exists():
        bucketed = MonthBuckets.measure(seed_df, "msg_date").deal(
            seed_df, seed_df.columns
        )
        missing_cols = BED_HISTORY_SCHEMA.keys() - seed_df.columns
        null_cols = {
            name: F.lit(None).cast(BED_HISTORY_SCHEMA[name]) for name in missing_cols
        }
        history.append(bucketed.withColumns(null_cols | _date_parts()))
    return history


def load_bed_mails(
    history: CsvLog, messages: DataFrame, layout: MailLayout
) -> DataFrame:
    """Append and return the bed lines from emails whose site and day are not yet in the history.

    Reports use only each day's first email (``rep_index`` 0). Stored days are never updated, so the
    load is idempotent. The history's metadata holds a checksum of each month's emails, so old
    emails left in the mailbox cost only a scan: unchanged months are not reprocessed.

    Email bodies are trimmed to their tables before any shuffle, then repartitioned by month and
    message ID to avoid skew in parsing and writing, even if one site and day has most emails.
    """
    emails = messages.filter(F.col("layout") == layout.name)
    dated_emails = emails.withColumn("msg_date", F.col("sent_at").cast("date"))
    (checksums, email_counts), metadata = (
        _compute_monthly_checksums_and_counts(dated_emails),
        history.note(),
    )
    changed_months = {
        month for month, _ in checksums.items() - metadata.get(layout.name, {}).items()
    }
    dated_emails = dated_emails.filter(month_label("msg_date").isin(changed_months))

    first_id = F.min_by("message_id", F.struct("sent_at", "message_id")).alias(
        "first_id"
    )
    stored_days = (
        history.read(lambda month: month in changed_months)
        .select(*SITE_DAY_KEY)
        .distinct()
    )
    new_days = (
        dated_emails.groupBy(*SITE_DAY_KEY)
        .agg(first_id)
        .join(stored_days, SITE_DAY_KEY, "left_anti")
    )
    new_emails = join_summary(
        dated_emails.withColumn("body", extract_table_text("body", layout)),
        new_days,
        SITE_DAY_KEY,
    )
    max_lines_by_month = {
        month: email_counts[month] * layout.segments for month in changed_months
    }
    bucketed = MonthBuckets.of_sizes("msg_date", max_lines_by_month).deal(
        new_emails, ["message_id"]
    )
    bed_lines = bucketed.select(
        BUCKET_COLUMN,
        "message_id",
        *SITE_DAY_KEY,
        (F.col("message_id") != F.col("first_id")).cast("int").alias("rep_index"),
        F.hour("sent_at").alias("hour"),
        F.inline(parse_bed_lines("body", layout)),
    )
    history.append(
        bed_lines.withColumns(_date_parts()), **metadata | {layout.name: checksums}
    )
    return history.last_appended().select(*MAIL_LINE_SCHEMA)


def _compute_monthly_checksums_and_counts(
    emails: DataFrame,
) -> tuple[dict[str, str], dict[str, int]]:
    """Return monthly checksums and email counts. Checksums detect added, removed or edited emails."""
    row_hash = F.xxhash64("message_id", "site_id", "sent_at", "body").cast(
        "decimal(20)"
    )
    by_month = emails.dropna(subset="msg_date").groupBy(month_label("msg_date"))
    stats = by_month.agg(F.sum(row_hash).cast("string"), F.count("*")).collect()
    return {month: checksum for month, checksum, _ in stats}, {
        month: n for month, _, n in stats
    }


def _date_parts() -> dict[str, Column]:
    return {
        "year": F.year("msg_date"),
        "month": F.month("msg_date"),
        "day": F.day("msg_date"),
    }
