"""Daily bed and patient counts by site and class, from a stream of bed-status emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.crosstab import sum_by
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.sources.bed_mails import (
    BED_LINES_TYPE,
    CURRENT_LAYOUT,
    LEGACY_LAYOUT,
    parse_bed_lines,
)
from wardbook.streaming.live_table import LiveTable, merge_batch

SITE_DAY_KEY = ["site_id", "msg_date"]
MAILS_SCHEMA = f"site_id:bigint msg_date:date sent_at:timestamp_ntz message_id:bigint lines:{BED_LINES_TYPE}"
COUNTS_SCHEMA = (
    "site_id:bigint msg_date:date class message_id:bigint bis:bigint occupied:bigint"
)


class BedCounts(LiveTable):
    """Bed counts parsed from the earliest email per site and day.

    A late-arriving email replaces that day's counts if it was sent earlier.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.mails = self._store("mails", MAILS_SCHEMA, "msg_date")
        self.counts = self._store("counts", COUNTS_SCHEMA, "msg_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        legacy_lines = F.when(
            F.col("layout") == LEGACY_LAYOUT.name,
            parse_bed_lines("body", LEGACY_LAYOUT),
        )
        parsed_columns = {
            "msg_date": F.col("sent_at").cast("date"),
            "lines": legacy_lines.otherwise(parse_bed_lines("body", CURRENT_LAYOUT)),
        }
        months = merge_batch(
            self.mails,
            batch_df.withColumns(parsed_columns),
            batch_id,
            lambda df: deduplicate_by_key(df, SITE_DAY_KEY, "sent_at", "message_id"),
        )
        lines_df = self.mails.read(months).select(
            *SITE_DAY_KEY, "message_id", F.inline("lines")
        )
        counts_df = sum_by(
            lines_df, [*SITE_DAY_KEY, "class", "message_id"], ["bis", "occupied"]
        )
        self.counts.replace(counts_df.fillna(0, ["occupied"]), months)

    def read(self) -> DataFrame:
        return self.counts.read()
