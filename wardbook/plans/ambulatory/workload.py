"""Monthly workload per doctor, for job planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.crosstab import CrosstabSheets, union_by_name

WORKLOAD_LABELS = ["doctor", "mcr_no", "detail"]
WORKLOAD_MEASURES = ["workload"]

THEATRE_SHEETS = CrosstabSheets(
    WORKLOAD_LABELS,
    {
        "inpatient_surgery": ["inpatient_surgeon", "surgeon_mcr_no", None],
        "day_surgery": ["day_surgeon", "surgeon_mcr_no", None],
    },
)
ANAESTHESIA_SHEETS = CrosstabSheets(
    WORKLOAD_LABELS, {"anaesthesia": [None, "anaesthetist_mcr_no", "pat_class"]}
)
CLINIC_SHEETS = CrosstabSheets(
    WORKLOAD_LABELS, {"clinic": ["attn_phy", "attn_mcr", "visit_tag"]}
)
URGENT_CARE_SHEETS = CrosstabSheets(
    WORKLOAD_LABELS, {"urgent_care": ["att_phy_name", "att_phy_mcr_no", None]}
)


def _pair_sheets_with_facts(
    surgeons: DataFrame,
    anaesthetists: DataFrame,
    visits: DataFrame,
    urgent_visits: DataFrame,
) -> list[tuple[CrosstabSheets, DataFrame]]:
    """Pair each set of sheets with its input facts.

    Surgeons and anaesthetists are aggregated separately because grouping by both would barely
    reduce the row count.
    """
    surgeon_workload = surgeons.withColumnRenamed(
        "procedure_count", "workload"
    ).withColumns(
        {
            f"{setting}_surgeon": F.when(F.col("setting") == setting, F.col("surgeon"))
            for setting in ("inpatient", "day")
        }
    )
    return [
        (THEATRE_SHEETS, surgeon_workload),
        (
            ANAESTHESIA_SHEETS,
            anaesthetists.withColumnRenamed("procedure_count", "workload"),
        ),
        (CLINIC_SHEETS, visits.withColumnRenamed("visits", "workload")),
        (URGENT_CARE_SHEETS, urgent_visits.withColumnRenamed("visits", "workload")),
    ]


def doctor_workload(
    procedures: DataFrame, visits: DataFrame, urgent_visits: DataFrame
) -> DataFrame:
    """Return all five workload sheets in one DataFrame."""
    sheet_inputs = _pair_sheets_with_facts(
        procedures, procedures, visits, urgent_visits
    )
    partial_sums = union_by_name(
        *(
            sheets.partial_sums(facts, WORKLOAD_MEASURES)
            for sheets, facts in sheet_inputs
        )
    )
    return THEATRE_SHEETS.totals(partial_sums, WORKLOAD_MEASURES)


def build_workload_sheets(
    surgeons: DataFrame,
    anaesthetists: DataFrame,
    visits: DataFrame,
    urgent_visits: DataFrame,
) -> dict[str, DataFrame]:
    """Build one DataFrame per ``doctor_workload`` sheet from the aggregates for each doctor role."""
    tables = {}
    for sheets, facts in _pair_sheets_with_facts(
        surgeons, anaesthetists, visits, urgent_visits
    ):
        report = sheets.crosstab(facts, WORKLOAD_MEASURES)
        tables |= {name: sheets.pick(report, name) for name in sheets.sources}
    return tables
