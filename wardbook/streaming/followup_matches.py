"""Post-discharge follow-ups, matched as soon as both the discharge and the visit have arrived."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.joins import join_summary
from wardbook.period import format_month, shift_month
from wardbook.plans.scorecard import followup
from wardbook.streaming.live_table import LiveTable, append_batch, merge_batch

EVENTS_SCHEMA = "is_visit:boolean ext_pat_no day:date case_no"
MATCHES_SCHEMA = "case_no ext_pat_no disch_date:date followup_date:date gap_days:int"

# Maximum months from discharge to follow-up, as any four consecutive months span at least 120 days.
MATCH_WINDOW_MONTHS = followup.FOLLOWUP_GAP_DAYS[-1] // 30 + 1


def union_patient_events(discharges_df: DataFrame, visits_df: DataFrame) -> DataFrame:
    """Union the two streams so that they share one checkpoint and can arrive in either order."""
    discharge_events_df = followup.filter_cohort(discharges_df).select(
        F.lit(False), "ext_pat_no", "disch_date", "case_no"
    )
    visit_events_df = followup.get_qualifying_visits(visits_df).select(
        F.lit(True), "*", F.lit(None)
    )
    events_df = discharge_events_df.union(visit_events_df).toDF(
        "is_visit", "ext_pat_no", "day", "case_no"
    )
    return events_df.dropna(subset=["ext_pat_no", "day"])


def _shift_months(months: Collection[str], offsets: Iterable[int]) -> set[str]:
    month_starts = [date.fromisoformat(f"{month}-01") for month in months]
    return {
        format_month(shift_month(start, offset))
        for offset in offsets
        for start in month_starts
    }


def _get_earliest_matches(matches: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("followup_date", "gap_days"))
    return matches.groupBy(*followup.CASE).agg(*min_exprs)


class FollowupMatches(LiveTable):
    """Follow-up matches built from the ``union_patient_events`` stream.

    Each batch recomputes the matches for its patients in the surrounding months.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.events = self._store("events", EVENTS_SCHEMA, "day")
        self.matches = self._store("matches", MATCHES_SCHEMA, "disch_date")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        appended_df = append_batch(
            self.events, batch_df, batch_id, lambda df: df.distinct()
        )
        patients_df = appended_df.select("ext_pat_no").distinct()

        def read_patient_events(months: set[str]) -> DataFrame:
            return join_summary(
                self.events.read(months), patients_df, ["ext_pat_no"], "left_semi"
            )

        discharge_months = _shift_months(
            self.events.latest().written, range(-MATCH_WINDOW_MONTHS, 1)
        )
        visit_months = _shift_months(discharge_months, range(MATCH_WINDOW_MONTHS + 1))
        discharges_df = read_patient_events(discharge_months).filter(~F.col("is_visit"))
        visits_df = read_patient_events(visit_months).filter("is_visit")
        matched_df = followup.match_followups(
            discharges_df.withColumnRenamed("day", "disch_date"),
            visits_df.select("ext_pat_no", F.col("day").alias("visit_date")),
        )
        gap_days = F.datediff("followup_date", "disch_date")
        merge_batch(
            self.matches,
            matched_df.withColumn("gap_days", gap_days),
            batch_id,
            _get_earliest_matches,
        )

    def read(self) -> DataFrame:
        return self.matches.read()
