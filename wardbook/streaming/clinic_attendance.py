"""Monthly clinic attendance, from a stream of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.functions.clock import month_start
from wardbook.operators.crosstab import sum_by, aggregate_cells
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.schemas import FEEDS
from wardbook.streaming.live_table import (
    LiveTable,
    merge_batch,
    append_batch_with_changelog,
)

VISIT_KEY = FEEDS["soc"].key
VISITS_SCHEMA = """
    case_no visit_date:date visit_no visit_time load_seq:bigint clinical_dept visit_tag pat_class
"""
ATTENDANCE_KEY = ["month", "clinical_dept", "visit_tag", "pat_class"]
ATTENDANCE_SCHEMA = "month clinical_dept visit_tag pat_class visits:bigint"


def _deduplicate_visits(rows: DataFrame) -> DataFrame:
    return deduplicate_by_key(rows, VISIT_KEY, "load_seq")


def _sum_visit_deltas(lines: DataFrame) -> DataFrame:
    return sum_by(lines, ATTENDANCE_KEY, ["visits"]).filter(F.col("visits") != 0)


class ClinicAttendance(LiveTable):
    """Attendance counts, deduplicated by lowest ``load_seq`` regardless of arrival order.

    Non-attended rows are also stored, with a null tag, because they can supersede a counted row.
    """

    def __init__(self, spark: SparkSession, folder: str, code_maps: CodeMaps) -> None:
        super().__init__(spark, folder)
        self.maps = code_maps
        self.visits = self._store("visits", VISITS_SCHEMA, "visit_date")
        self.attendance = self._store("attendance", ATTENDANCE_SCHEMA)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        label_columns = {
            "visit_tag": F.when(rules.is_attended_visit(), rules.visit_tag()),
            "pat_class": rules.visit_class(F.col("class_abc")),
        }
        dated_df = batch_df.filter(F.isnotnull("visit_date"))
        labeled_df = self.maps.with_labels(dated_df, "class", "class_abc").withColumns(
            label_columns
        )
        changelog_df = append_batch_with_changelog(
            self.visits, labeled_df, batch_id, VISIT_KEY, _deduplicate_visits
        )
        delta_columns = {"month": month_start("visit_date"), "visits": F.col("sign")}
        deltas_df = changelog_df.filter(F.isnotnull("visit_tag")).withColumns(
            delta_columns
        )
        merge_batch(
            self.attendance,
            aggregate_cells(deltas_df, ATTENDANCE_KEY, ["visits"]),
            batch_id,
            _sum_visit_deltas,
        )

    def read(self) -> DataFrame:
        return self.attendance.read()
