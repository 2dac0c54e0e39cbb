"""Utilisation of theatre time and clinic slots against planned sessions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.functions.clock import month_start
from wardbook.functions.inpatient_rules import PLANNED
from wardbook.operators.crosstab import (
    MONTH,
    CrosstabSheets,
    group_by_levels,
    union_by_name,
    sum_exprs,
)
from wardbook.plans.ambulatory import facts, surgery
from wardbook.sources.tables import Tables

SHEETS = CrosstabSheets(
    ["unit", "detail"],
    {
        "theatre_discipline": ["theatre", "discipline"],
        "theatre_room": ["theatre", "room"],
        "clinic_discipline": ["clinic", "discipline"],
    },
)
MEASURES = ["sessions", "capacity", "seconds", "visits", "no_shows"]


def _prepare_roster_sessions(roster: DataFrame) -> DataFrame:
    resource, unit = F.col("resource"), F.col("unit")
    return roster.withColumns(
        {
            "theatre": F.when(
                (resource == "theatre") & unit.isin(*rules.THEATRE_UNITS), unit
            ),
            "clinic": F.when(resource == "clinic", unit),
            MONTH: month_start("session_date"),
            "sessions": F.lit(1),
        }
    )


def _compute_theatre_usage(procedures: DataFrame) -> DataFrame:
    column_mapping = {
        "treatment_ou": "theatre",
        "treatment_rm": "room",
        "specialty": "discipline",
    }
    cases = surgery.theatre_cases(procedures).select(*column_mapping, MONTH, "seconds")
    return cases.withColumnsRenamed(column_mapping)


def _compute_clinic_usage(visits: DataFrame) -> DataFrame:
    no_show_flag = F.col("status").eqNullSafe(PLANNED).cast("int")
    return visits.filter(rules.is_consultation()).select(
        F.col("trt_ou_id").alias("clinic"),
        F.col("sub_specialty").alias("discipline"),
        month_start("visit_date").alias(MONTH),
        (1 - no_show_flag).alias("visits"),
        no_show_flag.alias("no_shows"),
    )


def capacity_utilisation(tables: Tables, cutoff_date: date) -> DataFrame:
    """Return each unit's monthly utilisation by discipline and by theatre room, with unit totals.

    Only activity before ``cutoff_date`` is counted. Theatre usage is measured in minutes, including
    turnaround, and clinic usage in attended consultations. A past consultation that still has
    planned status is a no-show. Activity without a session and sessions without activity are both
    included. Sessions are not deduplicated, because all sites use the same names.
    """
    activity = union_by_name(
        _prepare_roster_sessions(
            tables.read("planned_sessions").filter(F.col("session_date") < cutoff_date)
        ),
        _compute_theatre_usage(
            facts.procedures(tables).filter(F.col("operation_date") < cutoff_date)
        ),
        _compute_clinic_usage(
            tables.read("soc_visits").filter(F.col("visit_date") < cutoff_date)
        ),
    )
    detail_keys = ["sheet", "unit", "detail", MONTH]
    unit_keys = ["sheet", "unit", MONTH]
    grouped = group_by_levels(
        SHEETS.partial_sums(activity, MEASURES), [detail_keys, unit_keys], detail_keys
    )
    used_capacity = F.col("seconds") / 60 + F.col("visits")
    return (
        grouped.agg(*sum_exprs(MEASURES))
        .fillna(0, MEASURES)
        .withColumns(
            {
                "used": used_capacity,
                "utilisation": F.try_divide(used_capacity, "capacity"),
            }
        )
        .select(*detail_keys, "sessions", "capacity", "used", "no_shows", "utilisation")
    )
