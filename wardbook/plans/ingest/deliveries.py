"""Load outcomes of delivered files, and differences between preliminary and final versions.

A file name is delivered at most once per feed and run, and may be redelivered with new content
until a version flagged final has been loaded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.crosstab import union_by_name, sum_by
from wardbook.operators.ranking import add_summary_row_numbers
from wardbook.sources.printouts import ParsedPrintouts, is_archive, is_preliminary
from wardbook.sources.schemas import FEEDS, Feed
from wardbook.workspace import materialize_summary

FILE_KEY = ["feed", "file_name"]
LOADED_OUTCOMES = ("preliminary", "final")

# Broadcast the file-number lookup up to this many files. Above the threshold, use a regular join.
MAX_BROADCAST_FILES = 1_000_000


def _aggregate_over_versions(agg_expr: Column) -> Column:
    """Apply ``agg_expr`` over a window of each file's versions (at most one per run)."""
    return agg_expr.over(Window.partitionBy(*FILE_KEY))


def with_outcomes(files: DataFrame) -> DataFrame:
    """Add an ``outcome`` column: skipped, preliminary, final or the file's ``problem`` value."""
    is_valid_final = F.isnull("problem") & ~is_preliminary()
    final_run = _aggregate_over_versions(F.min(F.when(is_valid_final, F.col("run_no"))))
    outcome = (
        F.when(F.col("run_no") > final_run, "skipped")
        .when(is_valid_final, "final")
        .otherwise(F.coalesce("problem", F.lit("preliminary")))
    )
    return files.withColumn("outcome", outcome)


@dataclass(frozen=True)
class PendingFiles:
    """Parsed archives waiting to be loaded for one or more runs of a feed, numbered in load order."""

    printouts: ParsedPrintouts
    files: DataFrame
    first_run: int | None
    last_run: int | None
    file_count: int
    broken_count: int
    longest_file: int

    @classmethod
    def parse(cls, archives: DataFrame, feed: Feed, folder: str) -> PendingFiles:
        printouts = ParsedPrintouts.parse(archives, list(feed.printed), [feed], folder)
        parsed_files = materialize_summary(printouts.files, folder)
        pending_files = with_outcomes(parsed_files).filter(
            F.col("outcome") != "skipped"
        )
        files = add_summary_row_numbers(
            pending_files, parsed_files, ["run_no", "file_name"], "file_no", folder
        )
        stats = files.agg(
            F.min("run_no").alias("first_run"),
            F.max("run_no").alias("last_run"),
            F.count("*").alias("file_count"),
            F.count("problem").alias("broken_count"),
            F.zeroifnull(F.max("last_record")).alias("longest_file"),
        )
        return cls(printouts, files, **stats.first().asDict())

    @property
    def broken(self) -> DataFrame:
        return self.files.dropna(subset=["problem"]).select(
            "run_no", "file_name", "problem"
        )

    @property
    def final(self) -> DataFrame:
        return self.files.filter(F.col("outcome") == "final")

    @property
    def numbers_needed(self) -> int:
        return self.file_count * self.longest_file

    def records(self, numbered_after: int) -> DataFrame:
        """Return records from valid files, with ``load_seq`` increasing by run, file name and line."""
        valid_files = self.files.filter(F.isnull("problem")).select(
            "delivery_id", "file_no"
        )
        if self.file_count <= MAX_BROADCAST_FILES:
            valid_files = F.broadcast(valid_files)
        load_seq = (
            numbered_after
            + (F.col("file_no") - 1) * self.longest_file
            + F.col("line_no")
        )
        lineage_cols = {"load_seq": load_seq, "source_file": F.col("file_name")}
        return self.printouts.records_of(valid_files).withColumns(lineage_cols)


def delivery_outcomes(files: DataFrame) -> DataFrame:
    """Return each delivery's outcome and, if loaded, its record count, assuming empty ledgers."""
    archive_outcomes = with_outcomes(
        ParsedPrintouts.parse(files.filter(is_archive())).files
    )
    ignored_files = files.filter(~is_archive()).withColumn("outcome", F.lit("ignored"))
    record_count = F.when(
        F.col("outcome").isin(*LOADED_OUTCOMES), F.col("record_count")
    )
    return union_by_name(archive_outcomes, ignored_files).select(
        "delivery_id",
        "feed",
        "run_no",
        "file_name",
        "outcome",
        record_count.alias("record_count"),
    )


def _select_versions_to_compare(versions: DataFrame) -> DataFrame:
    """Return both versions of each restated file, adding ``preliminary_run`` and ``final_run``."""
    preliminary_flag = is_preliminary()
    run_no = F.col("run_no")
    preliminary_run = F.col("preliminary_run")
    final_run = F.col("final_run")
    first_final_run = F.min(F.when(~preliminary_flag, run_no))
    last_preliminary_run = F.max(
        F.when(preliminary_flag & (run_no < final_run), run_no)
    )
    return (
        versions.withColumn("final_run", _aggregate_over_versions(first_final_run))
        .withColumn("preliminary_run", _aggregate_over_versions(last_preliminary_run))
        .filter(F.isnotnull(preliminary_run) & run_no.isin(preliminary_run, final_run))
    )


def compute_restatements(files: DataFrame) -> DataFrame:
    """Compare each file's first final version with the last preliminary one before it.

    Records are compared by a SHA-256 digest of their typed values to reduce shuffle size.
    Only files delivered as both preliminary and final are unpacked.
    """
    archives = files.filter(is_archive())
    preliminary_flag = is_preliminary()
    is_restated = (F.bool_or(preliminary_flag) & F.bool_or(~preliminary_flag)).alias(
        "restated"
    )
    restated_files = archives.groupBy(*FILE_KEY).agg(is_restated).filter("restated")
    columns = dict.fromkeys(name for feed in FEEDS.values() for name in feed.printed)
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256)).alias("digest")
    printouts = ParsedPrintouts.parse(
        archives.join(restated_files, FILE_KEY, "left_semi"), ["case_no", digest]
    )

    versions = _select_versions_to_compare(printouts.sound_files)
    key_cols = [*FILE_KEY, "preliminary_run", "final_run"]
    records = printouts.records_of(
        versions.select("delivery_id", "preliminary_run", "final_run")
    )
    in_preliminary = F.col("before")
    in_final = F.col("after")
    case_changes = (
        records.groupBy(*key_cols, "case_no", "digest")
        .agg(
            F.bool_or(preliminary_flag).alias("before"),
            F.bool_or(~preliminary_flag).alias("after"),
        )
        .groupBy(*key_cols, "case_no")
        .agg(
            F.count_if(in_preliminary & in_final).alias("unchanged"),
            F.count_if(~in_final).alias("withdrawn"),
            F.count_if(~in_preliminary).alias("added"),
            F.bool_or(in_preliminary != in_final).cast("int").alias("cases_affected"),
        )
    )
    measures = ["unchanged", "withdrawn", "added", "cases_affected"]
    return sum_by(
        union_by_name(case_changes, versions.select(*key_cols)), key_cols, measures
    ).fillna(0, measures)
