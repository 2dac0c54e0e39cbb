"""New patient counts by care program.

Inpatient and outpatient programs are counted separately, so a patient can be new to several. A
patient is new if they have an *entry* contact (any admission or an in-person first visit) and no
contact with the program during the look-back period.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.ambulatory_rules import CONSULTATION_TYPES, is_charged_visit
from wardbook.functions.text import constant, contains_any
from wardbook.operators.crosstab import create_placeholder_row, union_by_name
from wardbook.period import Period
from wardbook.plans.inpatient.facts import load_inpatient_admissions
from wardbook.sources.tables import Tables

# Programs reported on the scorecard, by care setting.
PROGRAMS = {
    "inpatient": ["Fast Program", "Healthy Aging Program", "Palliative Program"],
    "outpatient": ["Chronic Program", "Healthy Aging Program"],
}
COHORT_KEY = ["setting", "program"]
LOOK_BACK_QUARTERS = 4

# Number of quarters that fit in a bigint bitmask after reserving bits for the look-back.
_QUARTERS_PER_PASS = 63 - LOOK_BACK_QUARTERS


def _get_patient_contacts(tables: Tables, period: Period) -> DataFrame:
    admissions = load_inpatient_admissions(tables, period)
    inpatient_contacts = tables.code_maps.with_labels(
        admissions, "adm_dept_ou", "program"
    ).select(
        F.lit("inpatient").alias("setting"),
        "program",
        "ext_pat_id",
        F.col("adm_date").alias("day"),
        F.lit(True).alias("is_entry"),
    )
    is_consultation = is_charged_visit() & contains_any(
        "visit_type", CONSULTATION_TYPES
    )
    visits = tables.read("soc_visits", period).filter(is_consultation)
    outpatient_contacts = visits.select(
        F.lit("outpatient").alias("setting"),
        F.col("clinical_dept").alias("program"),
        "ext_pat_id",
        F.col("visit_date").alias("day"),
        contains_any("visit_type", ("FV", "FW")).alias("is_entry"),
    )
    program = F.col("program")
    return union_by_name(
        inpatient_contacts.filter(program.isin(PROGRAMS["inpatient"])),
        outpatient_contacts.filter(program.isin(PROGRAMS["outpatient"])),
    ).filter(F.isnotnull("ext_pat_id"))


def _build_cohorts(spark: SparkSession) -> DataFrame:
    programs = F.explode(constant(PROGRAMS, "map<string,array<string>>")).alias(
        *COHORT_KEY
    )
    return (
        create_placeholder_row(spark)
        .select(programs)
        .withColumn("program", F.explode("program"))
    )


def _date_to_quarter_index(day: date) -> int:
    return day.year * 4 + (day.month - 1) // 3


def _quarter_index_to_period(index: int) -> Period:
    return Period.quarter_of(date(index // 4, index % 4 * 3 + 1, 1))


def new_patients_by_quarter(tables: Tables, period: Period) -> DataFrame:
    """Count new patients in each quarter overlapping the period, with a four-quarter look-back."""
    quarters = range(
        _date_to_quarter_index(period.start),
        _date_to_quarter_index(period.last_day) + 1,
    )
    offsets = range(0, len(quarters), _QUARTERS_PER_PASS)
    batches = [quarters[offset : offset + _QUARTERS_PER_PASS] for offset in offsets]
    return union_by_name(
        *(_count_new_patients_by_quarter(tables, batch) for batch in batches)
    )


def _count_new_patients_by_quarter(
    tables: Tables, quarters: Sequence[int]
) -> DataFrame:
    """Count new patients for a batch of quarters.

    Each patient's contacts and entries are encoded as two bitmasks with one bit per quarter, so
    all quarters share a single shuffle.
    """
    base_index = quarters[0] - LOOK_BACK_QUARTERS
    contacts = _get_patient_contacts(
        tables,
        Period(
            _quarter_index_to_period(base_index).start,
            _quarter_index_to_period(quarters[-1]).end,
        ),
    )
    bit = F.expr(f"shiftleft(1L, year(day) * 4 + quarter(day) - 1 - {base_index})")
    patients = contacts.groupBy(*COHORT_KEY, "ext_pat_id").agg(
        F.bit_or(bit).alias("seen"),
        F.bit_or(F.when(F.col("is_entry"), bit)).alias("entered"),
    )
    shifted_masks = (
        F.shiftleft("seen", lag) for lag in range(1, LOOK_BACK_QUARTERS + 1)
    )
    look_back_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), shifted_masks)
    flagged = patients.withColumn(
        "new_in", F.col("entered").bitwiseAND(F.bitwise_not(look_back_mask))
    )
    counts = [
        F.struct(
            F.lit(index // 4).alias("year"),
            F.lit(index % 4 + 1).alias("quarter"),
            F.zeroifnull(F.sum(F.bit_get("new_in", F.lit(index - base_index)))).alias(
                "new_patients"
            ),
        )
        for index in quarters
    ]
    by_cohort = union_by_name(flagged, _build_cohorts(tables.spark)).groupBy(
        *COHORT_KEY
    )
    return by_cohort.agg(F.array(*counts).alias("counts")).select(
        *COHORT_KEY, F.inline("counts")
    )


def count_new_patients_in_last_quarter(tables: Tables, period: Period) -> DataFrame:
    """Count new patients in the full quarter that contains the period's last day.

    The look-back extends to the start of the period.
    """
    quarter = Period.quarter_of(period.last_day)
    contacts = _get_patient_contacts(
        tables, Period(min(period.start, quarter.start), quarter.end)
    )
    is_new = (F.min("day") >= quarter.start) & F.bool_or("is_entry")
    patients = contacts.groupBy(*COHORT_KEY, "ext_pat_id").agg(is_new.alias("is_new"))
    by_cohort = union_by_name(patients, _build_cohorts(tables.spark)).groupBy(
        *COHORT_KEY
    )
    return by_cohort.agg(F.count_if("is_new").alias("new_patients"))
