"""Named waiting-time queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.period import DEFAULT_RUN_DATE, Period
from wardbook.plans.waiting import consults, surgery_waits
from wardbook.sources.queue_exports import load_queue_steps
from wardbook.sources.reports import publish
from wardbook.sources.tables import Tables
from wardbook.workspace import materialize, new_work_path, scratch_folder


def consult_waits(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each reportable consultation with its codes and wait, for investigating long waits."""
    tables = Tables(spark, data_dir)
    steps = tables.read("queue_steps", period)
    code_maps = tables.code_maps
    reportable = consults.get_reportable_consults(steps, code_maps)
    return consults.with_prior_investigation(reportable, steps, code_maps).select(
        "step_id",
        "service_date",
        "unit",
        "specialty_code",
        "wait_minutes",
        "prior_investigation",
    )


def consult_visit_matches(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return each consultation's first billed visit, subsidy code and count of matching visits."""
    tables = Tables(spark, data_dir)
    steps = tables.read("queue_steps", period)
    visits = tables.read("soc_visits", period)
    return consults.match_consults_to_visits(steps, visits)


def waiting_time_return(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
    sample_size: int = 50,
    seed: int = 1,
    exports_dir: str | None = None,
) -> DataFrame:
    """Publish ministry form F41, a random sample of consultations per unit; return the sample.

    If ``exports_dir`` is set, steps are loaded from the queue system's exports in that directory.
    """
    tables = Tables(spark, data_dir)
    report_dir = output_dir or new_work_path(spark, "form-f41")
    stamp = period.label if period else run_date.isoformat()
    with scratch_folder(spark, "consult-sample") as scratch_dir:
        if exports_dir:
            exported_steps = materialize(
                load_queue_steps(spark, exports_dir), scratch_dir
            )
            tables = tables.replacing(queue_steps=exported_steps)
        steps = tables.read("queue_steps", period)
        visits = tables.read("soc_visits", period)
        sample = consults.sample_consults(
            steps, tables.code_maps, sample_size, seed, scratch_dir
        )
        published = publish(
            {"form_f41": consults.build_waiting_time_lines(sample, visits)},
            report_dir,
            stamp,
        )
    return consults.aggregate_sampled_steps(published["form_f41"])


def approx_wait_percentiles(
    spark: SparkSession, data_dir: str, period: Period | None = None
) -> DataFrame:
    """Return the median, p95 and maximum consultation wait per unit and month, with totals."""
    return consults.compute_wait_percentiles(
        Tables(spark, data_dir).read("queue_steps", period)
    )


def form_f42_surgery_waits(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish ministry form F42, the waiting times for elective surgery; return its cases."""
    tables = Tables(spark, data_dir)
    surgeries = tables.read("surgeries")
    bookings = tables.read("surgery_bookings")
    cases = surgery_waits.build_elective_cases(surgeries, bookings, period)
    stamp = period.label if period else run_date.isoformat()
    return surgery_waits.publish_surgery_wait_report(
        cases, output_dir or new_work_path(spark, "form-f42"), stamp
    )
