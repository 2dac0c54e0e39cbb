"""Named ingestion queries.

Input files come from the delivery archive ``extract_files``. Stores, ledgers and file lists are
written to ``output_dir``; pass the same directory again to resume from the previous call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.crosstab import union_by_name
from wardbook.period import DEFAULT_PERIOD, DEFAULT_RUN_DATE, Period
from wardbook.plans.ingest import bed_history, deliveries, export, month_end, refresh
from wardbook.plans.ingest.form_restatement import FormFiling
from wardbook.sources import bed_mails, printouts
from wardbook.sources.csv_files import write_csv
from wardbook.sources.folders import restore_files
from wardbook.sources.queue_exports import read_queue_exports
from wardbook.sources.schemas import ACTIVITY_FEEDS, FEEDS, VISIT_FEEDS
from wardbook.sources.state import LEDGER_SCHEMA
from wardbook.sources.tables import Tables
from wardbook.workspace import (
    map_concurrently,
    materialize,
    new_work_path,
    scratch_folder,
)

STORED_VISIT_COLUMNS = """
    feed case_no visit_date visit_no visit_time ext_pat_id age status class postal_code
    referral_type referral_hospital prelim_flag source_file
""".split()
COMPACTED_VISIT_COLUMNS = "load_seq case_no visit_date visit_no visit_time ext_pat_id status prelim_flag".split()
EXPORTED_VISIT_COLUMNS = """
    load_seq case_no age visit_date visit_type trt_ou attn_phy referral_hospital comments in_sample
""".split()
RECORD_COLUMNS = """
    delivery_id line_no feed case_no event_date patient_id age trt_cat referral_type
    referral_hospital prelim_flag
""".split()


def refresh_visit_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the clinic extracts into the attended-visit and planned-visit stores; return both."""
    state_dir = output_dir or new_work_path(spark, "state")
    stores = refresh.replay_archive(Tables(spark, data_dir), VISIT_FEEDS, state_dir)
    return _union_stored_rows(stores).select(*STORED_VISIT_COLUMNS)


def refresh_activity_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five activity feeds into their stores; return a summary per feed and case."""
    state_dir = output_dir or new_work_path(spark, "state")
    stores = refresh.replay_archive(Tables(spark, data_dir), ACTIVITY_FEEDS, state_dir)
    cases = _union_stored_rows(stores).groupBy("feed", "case_no", "prelim_flag")
    return cases.agg(
        F.count("*").alias("row_count"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def _union_stored_rows(stores: list[refresh.FeedStore]) -> DataFrame:
    def read_with_labels(store: refresh.FeedStore) -> DataFrame:
        labels = {
            "feed": F.lit(store.feed.name),
            "event_date": F.col(store.feed.event_date),
        }
        return store.rows.read().withColumns(labels)

    return union_by_name(
        *map_concurrently(stores[0].rows.spark, read_with_labels, stores)
    )


def compact_visit_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and return the planned-visit store, keeping each visit's first-loaded row."""
    visits = Tables(spark, data_dir).opening("soc_visits")
    state_dir = output_dir or new_work_path(spark, "state")
    store = refresh.FeedStore.under(spark, FEEDS["soc_plan"], state_dir, opening=visits)
    if visits is None and not store.rows.exists():
        raise FileNotFoundError(f"there are no visits in {data_dir} or {state_dir}")
    store.compact()
    return store.rows.read().select(*COMPACTED_VISIT_COLUMNS)


def load_bed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append bed tables for dates missing from the bed history; return the new rows."""
    return _load_bed_mails(
        Tables(spark, data_dir), bed_mails.CURRENT_LAYOUT, output_dir
    )


def load_legacy_bed_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the bed history from archived emails in the legacy layout; return the new rows."""
    return _load_bed_mails(Tables(spark, data_dir), bed_mails.LEGACY_LAYOUT, output_dir)


def _load_bed_mails(
    tables: Tables, layout: bed_mails.MailLayout, state_dir: str | None
) -> DataFrame:
    folder = state_dir or new_work_path(tables.spark, "state")
    history = bed_history.open_history(
        tables.spark, folder, tables.opening("bed_status")
    )
    return bed_history.load_bed_mails(history, tables.read("bed_messages"), layout)


def month_end_close(
    spark: SparkSession,
    data_dir: str,
    month: str = f"{DEFAULT_RUN_DATE:%m/%Y}",
    output_dir: str | None = None,
) -> DataFrame:
    """Load extracts and bed emails, publish the inpatient reports, and return headline figures."""
    folder = output_dir or new_work_path(spark, "state")
    return month_end.close_month(
        Tables(spark, data_dir), month, folder, f"{folder}/reports"
    )


def restate_ministry_forms(
    spark: SparkSession,
    data_dir: str,
    period: Period = DEFAULT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all extracts and reissue the affected monthly forms; return the changed cells.

    Forms that have not been submitted yet are first written from the tables before the load.
    """
    tables = Tables(spark, data_dir)
    folder = output_dir or new_work_path(spark, "state")
    filing = FormFiling(spark, f"{folder}/ministry_forms", period)
    filing.submit(tables)
    feeds = [*month_end.INPATIENT_FEEDS, FEEDS["surgeries"], FEEDS["soc"]]
    stores = refresh.replay_archive(tables, feeds, folder)
    return filing.restate(refresh.override_tables_with_stores(tables, stores))


def export_visits_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample_size: int = 10_000,
    seed: int = 1,
) -> DataFrame:
    """Export all clinic visits and a random sample; return the full export read back from CSV."""
    visits = Tables(spark, data_dir).read("soc_visits")
    folder = f"{output_dir or new_work_path(spark, 'export')}/soc_visits"
    exported = export.export_with_sample(visits, "load_seq", folder, sample_size, seed)
    return exported.select(*EXPORTED_VISIT_COLUMNS)


def parse_zipped_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all zipped print-outs into typed records, listing malformed files in a CSV."""
    archives = (
        Tables(spark, data_dir).read("extract_files").filter(printouts.is_archive())
    )
    columns = [
        *"case_no age trt_cat referral_type referral_hospital".split(),
        printouts.event_date().alias("event_date"),
        F.coalesce("ext_pat_id", "ext_pat_no").alias("patient_id"),
    ]
    with scratch_folder(spark, "inbox") as inbox:
        parsed = printouts.ParsedPrintouts.parse(
            restore_files(archives, inbox), columns
        )
    folder = output_dir or new_work_path(spark, "lists")
    write_csv(parsed.broken_files, f"{folder}/broken_archives.csv", replace=True)
    return parsed.records.select(*RECORD_COLUMNS)


def parse_text_extracts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all plain-text print-outs into named cells, listing headerless files in a CSV."""
    text_files = (
        Tables(spark, data_dir)
        .read("extract_files")
        .filter(F.col("file_name").endswith(".txt"))
    )
    with scratch_folder(spark, "inbox") as inbox:
        cells, malformed_files = printouts.read_named_cells(
            restore_files(text_files, inbox)
        )
    folder = output_dir or new_work_path(spark, "lists")
    write_csv(malformed_files, f"{folder}/broken_texts.csv", replace=True)
    return cells


def parse_queue_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the service steps from all queue system exports."""
    exports = (
        Tables(spark, data_dir).read("extract_files").filter(F.col("feed") == "queue")
    )
    return read_queue_exports(restore_files(exports, new_work_path(spark, "inbox")))


def extract_file_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each delivered file's load outcome, and write the list of final files per feed."""
    files = Tables(spark, data_dir).read("extract_files")
    outcomes = materialize(deliveries.delivery_outcomes(files))
    final_files = outcomes.filter(F.col("outcome") == "final").select(
        "feed", *LEDGER_SCHEMA
    )
    folder = output_dir or new_work_path(spark, "lists")
    write_csv(
        final_files, f"{folder}/final_files.csv", replace=True, partition_by=["feed"]
    )
    return outcomes


def preliminary_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each final extract with the preliminary extract that was previously reported."""
    return deliveries.compute_restatements(
        Tables(spark, data_dir).read("extract_files")
    )
