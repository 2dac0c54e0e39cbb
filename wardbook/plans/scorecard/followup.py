"""Post-discharge follow-up of medical and geriatric patients at the hospital's clinics.

Planned visits count as follow-ups, but are deleted from the planned-visit store when retracted. An
append-only master list therefore records every qualifying case, and listed cases are never
re-evaluated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.inpatient_rules import has_inpatient_type
from wardbook.functions.text import contains_any
from wardbook.operators.crosstab import union_by_name, sum_exprs
from wardbook.operators.lookahead import collect_following_rows
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.period import Period
from wardbook.sources.csv_log import CsvLog
from wardbook.sources.reports import publish
from wardbook.sources.schemas import columns
from wardbook.sources.tables import Tables

LOOK_BACK_MONTHS = 37

# A follow-up is a visit 2 to 119 days after discharge, referred from the ward, to a doctor (not a
# nurse or therapist) at one of the follow-up clinics.
FOLLOWUP_GAP_DAYS = range(2, 120)
DISCHARGING_DEPARTMENTS = ("LSHAGERI", "LSCHRO", "LSFAMED")
FOLLOWUP_CLINICS = ("LSHAGERI", "LSCHRO")
NON_DOCTOR_TITLES = ("APN", "PODIATRIST", "PHYSIO", "PHARMACIST", "PSYCHOLOGIST")

CASE = ["case_no", "ext_pat_no", "disch_date"]
MASTER_SCHEMA = columns("case_no ext_pat_no disch_date:date added_in_run:int")
DENOMINATOR_DETAIL_COLUMNS = """
    adm_date adm_type dept_ou discharge_type_text referring_hospital_text discharge_physician_name
    pri_diag_code_text
""".split()


def open_master_list(spark: SparkSession, path: str) -> CsvLog:
    return CsvLog(spark, path, MASTER_SCHEMA)


def get_look_back_period(run_date: date) -> Period:
    return Period.before(run_date, LOOK_BACK_MONTHS).open_ended()


def filter_cohort(discharges: DataFrame) -> DataFrame:
    return discharges.filter(F.col("dept_ou").isin(*DISCHARGING_DEPARTMENTS))


def get_qualifying_visits(visits: DataFrame) -> DataFrame:
    """Return ``ext_pat_no`` and ``visit_date`` of candidate follow-ups, attended or planned."""
    return visits.filter(
        contains_any("visit_type", ("FV", "RV"))
        & F.col("sub_specialty_id").isin(*FOLLOWUP_CLINICS)
        & F.col("referral_hospital").contains("Intra-Dept referral Ward")
        & ~contains_any("attn_phy", NON_DOCTOR_TITLES)
    ).select(F.col("ext_pat_id").alias("ext_pat_no"), "visit_date")


def match_followups(discharges: DataFrame, visits: DataFrame) -> DataFrame:
    """Return discharges that have a follow-up, with the earliest visit as ``followup_date``."""
    matched = collect_following_rows(
        discharges, "disch_date", visits, "visit_date", "ext_pat_no", FOLLOWUP_GAP_DAYS
    )
    followup_date = F.array_min("ahead.visit_date").alias("followup_date")
    return matched.select(*discharges.columns, followup_date).dropna(
        subset=["followup_date"]
    )


def update_master(
    master: CsvLog, tables: Tables, period: Period, run_no: int | None = None
) -> None:
    """Append the period's newly followed-up cases to the master list. Reruns are idempotent.

    Discharges are deduplicated by patient and date, keeping the first-loaded row. A case that
    qualifies more than once is recorded with its earliest discharge date.

    The run number is committed with the list. If ``run_no`` is omitted, the previous number is
    reused when the period is unchanged and incremented otherwise.
    """
    existing_cases = master.read()
    period_key = f"{period.start}/{period.end}"
    if run_no is None:
        run_no = _get_run_number(master, period_key)
    discharges = filter_cohort(tables.read("discharges", period)).select(
        *CASE, "load_seq"
    )
    deduplicated = deduplicate_by_key(
        discharges, ["ext_pat_no", "disch_date"], "load_seq"
    )
    candidates = deduplicated.join(
        existing_cases.select("case_no"), "case_no", "left_anti"
    )
    matched = match_followups(
        candidates, get_qualifying_visits(tables.read("soc_visits", period))
    )
    new_cases = deduplicate_by_key(matched, ["case_no"], "disch_date", "load_seq")
    master.append(
        new_cases.withColumn("added_in_run", F.lit(run_no)),
        run_no=run_no,
        period=period_key,
    )


def _get_run_number(master: CsvLog, period_key: str) -> int:
    if last_run := master.note():
        return last_run["run_no"] + (last_run["period"] != period_key)
    if not master.exists():
        return 1
    # Only an imported list has no run metadata and needs a scan.
    return (master.read().agg(F.max("added_in_run")).first()[0] or 0) + 1


def publish_scorecard(
    tables: Tables,
    run_date: date,
    master: CsvLog,
    output_dir: str,
    restrict_numerator: bool = False,
) -> DataFrame:
    """Update the master list, then publish the quarterly rate and its underlying case lists.

    Patients who died, absconded or belong to another hospital are excluded from the denominator
    only, so the rate can exceed 1. Set ``restrict_numerator`` to exclude them from both.
    """
    period = get_look_back_period(run_date)
    code_maps = tables.code_maps
    update_master(master, tables, period)
    cohort = filter_cohort(tables.read("discharges", period)).filter(
        has_inpatient_type()
    )
    cohort = code_maps.with_membership(
        cohort, "discharge_type_text", "excluded_outcome"
    )
    cohort = code_maps.with_membership(
        cohort, "referring_hospital_text", "excluded_referrer"
    )
    eligible = cohort.filter(~F.col("excluded_outcome") & ~F.col("excluded_referrer"))
    followed_up = master.read().filter(period.covers("disch_date"))
    if restrict_numerator:
        followed_up = followed_up.join(
            eligible.select(*CASE).distinct(), CASE, "left_semi"
        )

    run_label = run_date.isoformat()
    case_lists = {
        "followup_numerator": followed_up,
        "followup_denominator": eligible.select(*CASE, *DENOMINATOR_DETAIL_COLUMNS),
    }
    rate = _compute_quarterly_rate(*publish(case_lists, output_dir, run_label).values())
    return publish({"followup_rate": rate}, output_dir, run_label)["followup_rate"]


def _compute_quarterly_rate(followed_up: DataFrame, eligible: DataFrame) -> DataFrame:
    combined = union_by_name(
        followed_up.withColumn("followed", F.lit(1)),
        eligible.withColumn("eligible", F.lit(1)),
    )
    return (
        combined.groupBy(
            F.year("disch_date").alias("year"), F.quarter("disch_date").alias("quarter")
        )
        .agg(*sum_exprs(["followed", "eligible"]))
        .withColumn("rate", F.try_divide("followed", "eligible"))
    )
