"""Readmission rates, distinct patient counts and patient identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import inpatient_rules as rules
from wardbook.functions.clock import month_start
from wardbook.functions.text import is_not_in, starts_with_any
from wardbook.operators.components import connected_components
from wardbook.operators.crosstab import (
    MONTH,
    union_by_name,
    sum_by,
    sum_exprs,
    aggregate_cells,
)
from wardbook.operators.joins import join_summary
from wardbook.operators.lookahead import collect_following_rows
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize

# Placeholder ID shared by many different patients.
UNREGISTERED = "UNREGISTERED"

READMISSION_GAP_DAYS = range(1, 31)

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations.
HLL_LG_CONFIG_K = 14

PATIENT_ID_COLUMNS = {
    "admissions": "ext_pat_id",
    "discharges": "ext_pat_no",
    "inflight": "ext_pat_id",
    "soc_visits": "ext_pat_id",
}


def readmission_rate(discharges: DataFrame, admissions: DataFrame) -> DataFrame:
    """Compute the emergency readmission rate by department and month.

    A readmission must have a different case number from the index stay.
    """
    is_live_discharge = rules.is_inpatient("disch_status") & ~rules.is_death()
    eligible = discharges.filter(
        is_live_discharge & (F.col("ext_pat_no") != UNREGISTERED)
    )
    index_stays = deduplicate_by_key(
        eligible.filter(F.isnotnull("disch_date")), ["case_no"], "load_seq"
    )

    # A day's min and max case numbers are enough to detect a case other than the index stay.
    emergency_days = (
        admissions.filter(starts_with_any("adm_type", rules.EMERGENCY_TYPES))
        .filter(
            is_not_in("adm_status", rules.PLANNED)
            & (F.col("ext_pat_id") != UNREGISTERED)
        )
        .groupBy(F.col("ext_pat_id").alias("ext_pat_no"), "adm_date")
        .agg(F.min("case_no").alias("lowest"), F.max("case_no").alias("highest"))
    )
    case_no = F.col("case_no")
    is_readmitted = F.exists(
        "ahead", lambda day: (day["lowest"] != case_no) | (day["highest"] != case_no)
    )
    derived_cols = {
        MONTH: month_start("disch_date"),
        "index_stays": F.lit(1),
        "readmitted": is_readmitted.cast("int"),
    }
    flagged_stays = collect_following_rows(
        index_stays,
        "disch_date",
        emergency_days,
        "adm_date",
        "ext_pat_no",
        READMISSION_GAP_DAYS,
    ).withColumns(derived_cols)
    counts = aggregate_cells(
        flagged_stays, ["dept_ou", MONTH], ["index_stays", "readmitted"]
    )
    return counts.withColumn("rate", F.try_divide("readmitted", "index_stays"))


def estimate_distinct_patients(visits: DataFrame) -> DataFrame:
    """Estimate distinct patients with one HyperLogLog sketch per department and quarter.

    Yearly counts and totals are computed by merging those sketches.
    """
    keys = ["clinical_dept", "year", "quarter"]
    sketch = F.hll_sketch_agg(F.xxhash64("ext_pat_id"), HLL_LG_CONFIG_K)
    quarterly = (
        visits.dropna(subset=["visit_date", "clinical_dept", "ext_pat_id"])
        .withColumns({"year": F.year("visit_date"), "quarter": F.quarter("visit_date")})
        .groupBy(*keys)
        .agg(*sum_exprs(["visits"]), sketch.alias("ids"))
    )
    time_grains = (["year", "quarter"], ["year"], [])
    grouping_sets = [
        [*dept, *grain] for dept in (["clinical_dept"], []) for grain in time_grains
    ]
    patient_count = F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("patients")
    return quarterly.groupingSets(grouping_sets, *keys).agg(
        *sum_exprs(["visits"]), patient_count
    )


def get_case_patient_pairs(tables: Tables) -> DataFrame:
    """Return distinct ``(case_no, patient_id)`` pairs across feeds, excluding placeholder IDs."""
    pairs = (
        tables.read(table).select("case_no", F.col(column).alias("patient_id"))
        for table, column in PATIENT_ID_COLUMNS.items()
    )
    return union_by_name(*pairs).filter(F.col("patient_id") != UNREGISTERED).distinct()


def _build_patient_id_edges(pairs: DataFrame) -> DataFrame:
    """Build edges between each case's lowest patient ID (the ``anchor``) and its other IDs.

    A case with n IDs yields n - 1 edges rather than n^2 pairs, and most cases yield none.
    """
    multi_id_cases = pairs.groupBy("case_no").count().filter(F.col("count") > 1)
    multi_id_pairs = materialize(
        join_summary(pairs, multi_id_cases, ["case_no"], "left_semi")
    )
    anchors = multi_id_pairs.groupBy("case_no").agg(F.min("patient_id").alias("anchor"))
    return join_summary(multi_id_pairs, anchors, ["case_no"]).filter(
        F.col("patient_id") != F.col("anchor")
    )


def link_patient_ids(pairs: DataFrame) -> DataFrame:
    """Assign the same ``person_id`` to patient IDs transitively connected by shared cases."""
    pairs = materialize(pairs)
    edges = _build_patient_id_edges(pairs)
    components = connected_components(edges, "patient_id", "anchor").toDF(
        "patient_id", "component"
    )

    # Subtract one per edge so that a case with multiple IDs is counted once per person.
    deltas = union_by_name(
        pairs.withColumn("cases", F.lit(1)), edges.withColumn("cases", F.lit(-1))
    )
    case_counts = sum_by(deltas, ["patient_id"], ["cases"])
    members = case_counts.join(components, "patient_id")
    persons = members.groupBy("component").agg(
        F.min("patient_id").alias("person_id"),
        F.count("*").alias("id_count"),
        F.sum("cases").alias("case_count"),
    )
    linked_ids = join_summary(components, persons, ["component"])
    return case_counts.join(linked_ids, "patient_id", "left").select(
        "patient_id",
        F.coalesce("person_id", "patient_id").alias("person_id"),
        F.coalesce("id_count", F.lit(1)).alias("id_count"),
        F.coalesce("case_count", "cases").alias("case_count"),
    )
