"""Daily census per ward, from a stream of census rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.sources.printouts import PRELIMINARY_FLAG
from wardbook.streaming.live_table import (
    LiveTable,
    merge_batch,
    append_batch_with_changelog,
)

WARD_DAY_KEY = ["ward", "inflight_date"]
NIGHTS_SCHEMA = "ward inflight_date:date case_no census_rows:bigint preliminary:boolean"
CENSUS_SCHEMA = (
    "ward inflight_date:date census_rows:bigint cases:bigint preliminary:boolean"
)


def _build_census_aggregates() -> list[Column]:
    row_count = F.sum("census_rows")
    any_preliminary = F.bool_or("preliminary")
    return [row_count.alias("census_rows"), any_preliminary.alias("preliminary")]


def _aggregate_by_case_night(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WARD_DAY_KEY, "case_no").agg(*_build_census_aggregates())


def _aggregate_by_ward_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WARD_DAY_KEY).agg(
        *_build_census_aggregates(), F.sum("cases").alias("cases")
    )


class WardCensus(LiveTable):
    """Daily census with state per ward, night and case, so late duplicates never recount a case."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.nights = self._store("nights", NIGHTS_SCHEMA, "inflight_date")
        self.census = self._store("census", CENSUS_SCHEMA, "inflight_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        measure_columns = {
            "census_rows": F.lit(1),
            "preliminary": F.col("prelim_flag") == PRELIMINARY_FLAG,
        }
        incoming_df = batch_df.dropna(subset=WARD_DAY_KEY).withColumns(measure_columns)
        changelog_df = append_batch_with_changelog(
            self.nights,
            incoming_df,
            batch_id,
            [*WARD_DAY_KEY, "case_no"],
            _aggregate_by_case_night,
        )
        delta_columns = {
            "census_rows": F.col("sign") * F.col("census_rows"),
            "cases": F.col("sign"),
        }
        merge_batch(
            self.census,
            changelog_df.withColumns(delta_columns),
            batch_id,
            _aggregate_by_ward_day,
        )

    def read(self) -> DataFrame:
        return self.census.read()
