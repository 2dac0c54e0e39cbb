"""Named streaming queries.

Each query processes the available input files and returns the stored result. Reuse an
``output_dir`` to resume from its checkpoint and process only new files. A backlog is processed
``files_per_batch`` files at a time. Set ``every`` (e.g. ``5 minutes``) to keep the job running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardbook.sources.tables import Tables
from wardbook.streaming.bed_counts import BedCounts
from wardbook.streaming.clinic_attendance import ClinicAttendance
from wardbook.streaming.extract_ingest import ExtractIngest
from wardbook.streaming.followup_matches import FollowupMatches, union_patient_events
from wardbook.streaming.ward_census import WardCensus
from wardbook.workspace import new_work_path

FILES_PER_BATCH = 1000


def stream_ward_census(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain the daily census per ward, handling late and duplicate rows."""
    census = WardCensus(spark, output_dir or new_work_path(spark, "ward-census"))
    return census.catch_up(
        Tables(spark, data_dir).stream("inflight", files_per_batch), every
    )


def stream_clinic_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly clinic attendance, deduplicating each visit to its first-loaded row."""
    tables = Tables(spark, data_dir)
    folder = output_dir or new_work_path(spark, "clinic-attendance")
    attendance = ClinicAttendance(spark, folder, tables.code_maps)
    return attendance.catch_up(tables.stream("soc_visits", files_per_batch), every)


def stream_bed_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily bed and patient counts by site and class as bed-status emails arrive."""
    counts = BedCounts(spark, output_dir or new_work_path(spark, "bed-counts"))
    return counts.catch_up(
        Tables(spark, data_dir).stream("bed_messages", files_per_batch), every
    )


def stream_followup_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Match each discharge to its earliest follow-up visit, regardless of arrival order."""
    tables = Tables(spark, data_dir)
    matches = FollowupMatches(
        spark, output_dir or new_work_path(spark, "followup-matches")
    )
    streams = (
        tables.stream(name, files_per_batch) for name in ("discharges", "soc_visits")
    )
    return matches.catch_up(union_patient_events(*streams), every)


def stream_extract_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest extracts, with each version superseding the last until a final version is loaded."""
    ingest = ExtractIngest(spark, output_dir or new_work_path(spark, "extract-ingest"))
    return ingest.catch_up(
        Tables(spark, data_dir).stream("extract_files", files_per_batch), every
    )
