"""Records of each extract's active version, from a stream of file deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.clock import month_start
from wardbook.operators.crosstab import union_by_name
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.plans.ingest.deliveries import FILE_KEY
from wardbook.sources.csv_files import write_csv
from wardbook.sources.printouts import (
    ParsedPrintouts,
    event_date,
    is_archive,
    is_preliminary,
)
from wardbook.sources.store import PROVISIONAL
from wardbook.streaming.live_table import LiveTable, append_batch
from wardbook.workspace import materialize, scratch_folder

RECORDS_SCHEMA = (
    "feed file_name line_no:int run_no:int prelim_flag case_no event_date:date"
)
VERSIONS_SCHEMA = (
    "feed file_name run_no:int prelim_flag months:array<struct<event_date:date>>"
)


def _select_active_versions(versions: DataFrame, *tie_break: str) -> DataFrame:
    preliminary = is_preliminary()
    run_no = F.col("run_no").cast("bigint")
    sort_keys = [preliminary, F.when(preliminary, -run_no).otherwise(run_no)]
    return deduplicate_by_key(versions, FILE_KEY, *sort_keys, *tie_break)


class ExtractIngest(LiveTable):
    """Records from each file's earliest valid final version, or else its latest valid version.

    Preliminary records have their own partition and final records are appended. A month is
    rewritten only when a final version is superseded by an earlier one, so ``versions`` tracks each
    version's months. It is committed last, so a replayed batch activates the same versions.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.records = self._store("records", RECORDS_SCHEMA, "event_date")
        self.versions = self._store("versions", VERSIONS_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark, "extract-batch") as scratch:
            value_columns = ["case_no", event_date().alias("event_date")]
            printouts = ParsedPrintouts.parse(
                batch_df.filter(is_archive()), value_columns, folder=scratch
            )
            error_report_path = f"{self.folder}/broken_files/batch={batch_id}"
            write_csv(printouts.broken_files, error_report_path, replace=True)

            activated_df = materialize(
                self._taking_force(printouts.sound_files), scratch
            )
            records_df = printouts.records_of(activated_df.select("delivery_id"))
            if self.records.latest().note.get("batch_id") != batch_id:
                self._replace_records(
                    activated_df.select(*FILE_KEY), records_df, batch_id
                )

            month = F.struct(month_start("event_date").alias("event_date"))
            file_months_df = records_df.groupBy(*FILE_KEY).agg(
                F.collect_set(month).alias("months")
            )
            append_batch(
                self.versions,
                activated_df.join(file_months_df, FILE_KEY, "left"),
                batch_id,
                _select_active_versions,
            )

    def read(self) -> DataFrame:
        return self.records.read()

    def _taking_force(self, incoming_df: DataFrame) -> DataFrame:
        """Return the incoming versions that become active.

        Stored versions win ties because their null ``delivery_id`` sorts first.
        """
        existing_df = self.versions.read().join(incoming_df, FILE_KEY, "left_semi")
        active_df = _select_active_versions(
            union_by_name(existing_df, incoming_df), "delivery_id"
        )
        return active_df.dropna(subset=["delivery_id"]).drop("months")

    def _replace_records(
        self, file_keys_df: DataFrame, records_df: DataFrame, batch_id: int
    ) -> None:
        superseded_df = (
            self.versions.read()
            .filter(~is_preliminary())
            .join(file_keys_df, FILE_KEY, "left_semi")
        )
        affected_partitions = {
            PROVISIONAL,
            *self.records.months_of(superseded_df.select(F.inline("months"))),
        }
        retained_df = self.records.read(affected_partitions).join(
            file_keys_df, FILE_KEY, "left_anti"
        )
        merged_df = union_by_name(retained_df, records_df).withColumn(
            PROVISIONAL, is_preliminary()
        )
        self.records.replace(merged_df, affected_partitions, batch_id=batch_id)
