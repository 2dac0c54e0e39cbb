"""Consultation waiting times for booked patients, computed from clinic queue data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.ambulatory_rules import subsidy_code
from wardbook.functions.clock import parse_clock_minutes, month_start
from wardbook.functions.inpatient_rules import PLANNED
from wardbook.functions.text import all_not_null, is_not_in
from wardbook.operators.crosstab import MONTH, crosstab, union_by_name
from wardbook.operators.joins import join_summary
from wardbook.operators.percentiles import histogram_percentiles
from wardbook.operators.sampling import sample_per_group
from wardbook.sources.code_maps import CodeMaps
from wardbook.workspace import materialize

# The cardiology department is reported as its own unit, regardless of the treatment unit.
CARDIOLOGY_UNIT = "LSCHCACA"

TICKET_KEY = ["service_date", "ic_number", "queue_no"]
VISIT_JOIN_KEY = ["service_date", "ic_number", "treatment_ou"]
SAMPLED_STEP_COLUMNS = (
    "unit sample_no specialty_code step_id wait_minutes prior_investigation".split()
)
F41_COLUMNS = """
    unit sample_no step_id load_seq case_no ext_pat_id trt_ou service_date specialty_code
    subsidy_code appt_time check_in_time prior_investigation wait_start_time serving_start_time
    wait_minutes
""".split()


def get_eligible_consults(steps: DataFrame) -> DataFrame:
    """Return booked consultations whose wait began at or after the appointment time.

    Adds the ``unit`` and ``wait_minutes`` columns.
    """
    eligible = steps.filter(
        F.col("visit_type").isin("FV", "RV")
        & (F.col("service_type") == "Consultation")
        & (parse_clock_minutes("wait_start_time") >= parse_clock_minutes("appt_time"))
    )
    unit = F.when(F.col("dept_ou") == CARDIOLOGY_UNIT, CARDIOLOGY_UNIT).otherwise(
        F.col("treatment_ou")
    )
    return eligible.withColumns(
        {"unit": unit, "wait_minutes": parse_clock_minutes("wait_time")}
    )


def get_reportable_consults(steps: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Return eligible consultations whose unit has a specialty code on the waiting-time report."""
    labelled_consults = code_maps.with_labels(
        get_eligible_consults(steps), "unit", "specialty_code"
    )
    return labelled_consults.dropna(subset=["specialty_code"])


def with_prior_investigation(
    consults: DataFrame, steps: DataFrame, code_maps: CodeMaps
) -> DataFrame:
    """Add the ``prior_investigation`` code.

    It is 1 if the ticket has a service on the ``investigation`` list besides this consultation,
    2 if it does not, and null if any part of the ticket key is null.
    """
    multi_service_tickets = (
        code_maps.with_membership(steps, "service_type", "investigation")
        .filter("investigation")
        .groupBy(*TICKET_KEY)
        .agg(F.count("*").alias("services"))
        .filter(F.col("services") > 1)
    )
    investigation_code = F.when(F.isnotnull("services"), 1).when(
        all_not_null(TICKET_KEY), 2
    )
    joined = join_summary(consults, multi_service_tickets, TICKET_KEY, "left")
    return joined.withColumn("prior_investigation", investigation_code).drop("services")


def get_billed_visits(visits: DataFrame) -> DataFrame:
    """Return visits that took place, with the join keys renamed to match the queue schema."""
    return visits.filter(is_not_in("status", PLANNED)).select(
        F.col("visit_date").alias("service_date"),
        F.col("ext_pat_id").alias("ic_number"),
        F.col("trt_ou_id").alias("treatment_ou"),
        "load_seq",
        "case_no",
        "trt_ou",
        subsidy_code().alias("subsidy_code"),
    )


def match_consults_to_visits(steps: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each consultation's count of matching visits and its first match in load order.

    Visits are aggregated to one row per join key first, so a shared ID cannot fan out the join.
    The queue covers far fewer days than the visit store, so its date range limits the scan.
    """
    min_date = steps.agg(F.min("service_date")).scalar()
    max_date = steps.agg(F.max("service_date")).scalar()
    first_visit = F.min_by(F.struct("case_no", "trt_ou", "subsidy_code"), "load_seq")
    visit_summary = (
        get_billed_visits(
            visits.filter(F.col("visit_date").between(min_date, max_date))
        )
        .groupBy(*VISIT_JOIN_KEY)
        .agg(F.count("*").alias("visit_count"), first_visit.alias("first"))
    )
    joined = join_summary(
        get_eligible_consults(steps), visit_summary, VISIT_JOIN_KEY, "left"
    )
    return joined.select(
        "step_id", F.zeroifnull("visit_count").alias("visit_count"), "first.*"
    )


def sample_consults(
    steps: DataFrame, code_maps: CodeMaps, sample_size: int, seed: int, scratch_dir: str
) -> DataFrame:
    """Sample reportable consultations per unit and add ``prior_investigation``.

    The sample is materialized in ``scratch_dir`` so that Spark knows it is small and uses it to
    filter the queue steps and visits during the scan.
    """
    consults = get_reportable_consults(steps, code_maps)
    sample = sample_per_group(
        consults, ["unit"], sample_size, "step_id", seed, "sample_no"
    )
    materialized_sample = materialize(sample, scratch_dir)
    ticket_steps = steps.join(
        materialized_sample.select(*TICKET_KEY), TICKET_KEY, "left_semi"
    )
    return materialize(
        with_prior_investigation(materialized_sample, ticket_steps, code_maps),
        scratch_dir,
    )


def build_waiting_time_lines(sample: DataFrame, visits: DataFrame) -> DataFrame:
    """Build form F41: one row per sampled consultation and matching visit, or one if unmatched.

    This avoids a left join because Spark cannot split a skewed key on the right side of one.
    """
    billed_visits = get_billed_visits(visits)
    matched_keys = (
        billed_visits.select(*VISIT_JOIN_KEY)
        .join(sample.select(*VISIT_JOIN_KEY), VISIT_JOIN_KEY, "left_semi")
        .distinct()
    )
    report_lines = union_by_name(
        billed_visits.join(sample, VISIT_JOIN_KEY),
        sample.join(matched_keys, VISIT_JOIN_KEY, "left_anti"),
    )
    return report_lines.withColumnRenamed("ic_number", "ext_pat_id").select(
        *F41_COLUMNS
    )


def aggregate_sampled_steps(report_lines: DataFrame) -> DataFrame:
    """Return one row per sampled consultation, with its visits' subsidy codes in load order."""
    visit = F.when(F.isnotnull("load_seq"), F.struct("load_seq", "subsidy_code"))
    subsidy_codes = F.sort_array(F.collect_list(visit))["subsidy_code"]
    return report_lines.groupBy(*SAMPLED_STEP_COLUMNS).agg(
        subsidy_codes.alias("subsidy_codes")
    )


def compute_wait_percentiles(steps: DataFrame) -> DataFrame:
    """Compute the median, 95th percentile and maximum wait per unit and month, with totals.

    A wait has only 1,440 possible values, so a histogram gives exact percentiles.
    """
    derived_columns = {MONTH: month_start("service_date"), "consults": F.lit(1)}
    consults = get_eligible_consults(steps).withColumns(derived_columns)
    histogram = crosstab(consults, ["unit"], ["consults"], within=["wait_minutes"])
    report = histogram_percentiles(
        histogram, ["unit", MONTH], "wait_minutes", "consults", [50, 95]
    )
    return report.withColumnRenamed("highest", "max_wait")
