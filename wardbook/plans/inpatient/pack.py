"""The monthly inpatient job: 38 reports, a case list and the headline metrics.

Running each report separately would scan the source tables dozens of times. Instead, each table is
scanned once to compute every aggregate the reports need; only the case list rereads its month of
admissions. The reports are then computed concurrently from these summaries.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators.crosstab import (
    MONTH,
    CrosstabSheets,
    union_by_name,
    sum_by,
    aggregate_cells,
    with_grand_total,
)
from wardbook.operators.grids import build_month_spine
from wardbook.operators.summaries import SumSpec, write_summaries
from wardbook.period import Period
from wardbook.plans.inpatient import acuity, beds, facts, flow, forms
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.reports import publish
from wardbook.sources.tables import Tables
from wardbook.workspace import (
    map_concurrently,
    materialize_summary,
    scratch_folder,
    run_concurrently,
)

ADMISSION_DIMENSIONS = """
    month ward paying_status adm_type admit_type admit_sub_type dept_name moh_dept
    discharging_moh_dept resident_type care_class wish_cls adm_acmd_cat
""".split()
DISCHARGE_DIMENSIONS = """
    month ward within_24h discharge_type_text program dept_name moh_dept resident_type class_abc
    care_class referral_group
""".split()
PATIENT_DAY_DIMENSIONS = """
    month ward program dept_name moh_dept resident_type class_abc care_class care_class_moh
    accom_category bed_class
""".split()
BED_DIMENSIONS = ["month", "ward", "class"]
STAY_DIMENSIONS = ["month", "acuity", "dept_name", "case_no"]

# Reports with one section per month, sorted by month descending.
MONTHLY_REPORT_NAMES = ["daily_discharges", "daily_census", "form_f10_patient_days"]

FrameTransform = Callable[[DataFrame], DataFrame]


class InpatientSummaries(NamedTuple):
    """Pre-aggregated inputs for the inpatient reports.

    ``stays`` retains case numbers because the acuity reports count distinct cases. The daily
    reports include every ward and exclude same-day stays.
    """

    admissions: DataFrame
    discharges: DataFrame
    days: DataFrame
    stays: DataFrame
    daily_discharges: DataFrame
    daily_census: DataFrame


def publish_inpatient_pack(
    tables: Tables, period: Period, output_dir: str, all_months: bool = False
) -> DataFrame:
    """Publish the period's reports under ``output_dir`` and return its headline metrics.

    Daily reports, ministry forms and the admission case list cover the period's last month. With
    ``all_months``, the reports and forms cover the whole period and the case list is skipped.
    The headline metrics are written last.
    """
    spark = tables.spark
    detail_period = period if all_months else period.last_month()
    sort_orders = dict.fromkeys(MONTHLY_REPORT_NAMES, [F.desc(MONTH)])
    write_reports = partial(
        publish, folder=output_dir, stamp=period.label, order=sort_orders
    )

    def write_case_list() -> None:
        if not all_months:
            flow.export_case_list(
                facts.load_inpatient_admissions(tables, detail_period),
                detail_period,
                output_dir,
            )

    with scratch_folder(spark, "inpatient-pack") as scratch_dir:
        materialize = partial(materialize_summary, folder=scratch_dir)
        summaries, bed_days, _ = run_concurrently(
            spark,
            lambda: build_summaries(tables, period, detail_period, scratch_dir),
            lambda: materialize(_summarize_bed_days(tables, period)),
            write_case_list,
        )
        headline_metrics, *_ = run_concurrently(
            spark,
            lambda: materialize(_build_headline_metrics(summaries, bed_days, period)),
            lambda: write_reports(
                _build_acuity_reports(summaries, period, materialize)
            ),
            lambda: write_reports(_build_flow_reports(summaries, period, materialize)),
            lambda: write_reports(
                _build_bed_reports(summaries, bed_days, period, materialize)
            ),
            lambda: write_reports(
                ministry_forms(summaries, tables.code_maps, detail_period)
            ),
            lambda: write_reports(build_daily_reports(summaries)),
        )
        return write_reports({"headline": headline_metrics})["headline"]


def build_summaries(
    tables: Tables,
    period: Period,
    detail_period: Period,
    folder: str,
    by_case: bool = True,
) -> InpatientSummaries:
    """Build the summaries with one scan each of admissions, census and discharges.

    The daily summaries cover ``detail_period``. Jobs that do not need ``stays``, by far the
    largest summary, can pass ``by_case=False`` to leave it empty.
    """
    code_maps = tables.code_maps

    def summarize_admissions_and_census() -> dict[str, DataFrame]:
        # An admission can also count as a patient day with different dimension values, so
        # preserve the admission's values in a struct.
        admissions = facts.to_admission_facts(
            facts.load_inpatient_admissions(tables, period)
        )
        admission_struct = F.when(
            facts.is_in_ward(), F.struct(*ADMISSION_DIMENSIONS, "admissions")
        ).alias("own")
        census = tables.read("inflight", period)
        patient_days = facts.to_patient_day_rows(
            census, facts.classify_admissions(admissions, code_maps), admission_struct
        )
        admission_cols = [f"own.{name}" for name in ADMISSION_DIMENSIONS]
        measures = ["patient_days"]
        is_census_night = (F.col("origin") == "census") & detail_period.covers(
            "stay_date"
        )
        specs = {
            "admissions": SumSpec(
                admission_cols, ["own.admissions"], F.isnotnull("own")
            ),
            "days": SumSpec(PATIENT_DAY_DIMENSIONS, measures, facts.is_patient_day()),
            "stays": SumSpec(
                STAY_DIMENSIONS, measures, facts.is_patient_day() & F.lit(by_case)
            ),
            "daily_census": SumSpec(["stay_date", "ward"], measures, is_census_night),
        }
        return write_summaries(
            facts.classify_patient_days(patient_days, code_maps), specs, folder
        )

    def summarize_discharges() -> dict[str, DataFrame]:
        discharges = facts.to_discharge_facts(
            facts.load_inpatient_discharges(tables, period)
        )
        daily_spec = SumSpec(
            ["disch_date", "ward"], ["discharges"], detail_period.covers("disch_date")
        )
        monthly_spec = SumSpec(
            DISCHARGE_DIMENSIONS, ["discharges", "deaths"], facts.is_in_ward()
        )
        specs = {"discharges": monthly_spec, "daily_discharges": daily_spec}
        return write_summaries(
            facts.classify_discharges(discharges, code_maps), specs, folder
        )

    stay_summaries, discharge_summaries = run_concurrently(
        tables.spark, summarize_admissions_and_census, summarize_discharges
    )
    return InpatientSummaries(**stay_summaries, **discharge_summaries)


def _summarize_bed_days(tables: Tables, period: Period) -> DataFrame:
    return sum_by(
        facts.load_classified_bed_days(tables, period), BED_DIMENSIONS, ["bed_days"]
    )


def _build_headline_metrics(
    summaries: InpatientSummaries, bed_days: DataFrame, period: Period
) -> DataFrame:
    measures = ["admissions", "discharges", "deaths", "patient_days", "bed_days"]
    month_spine = build_month_spine(summaries.days.sparkSession, period)
    patient_days = summaries.days.dropna(subset=["ward"])
    activity = union_by_name(
        month_spine, summaries.admissions, summaries.discharges, patient_days, bed_days
    )
    return with_grand_total(
        aggregate_cells(activity, [MONTH], measures), MONTH, measures
    ).withColumns(
        {
            "occupancy": F.try_divide("patient_days", "bed_days"),
            "alos": F.try_divide("patient_days", "discharges"),
        }
    )


def _split_by_sheet(
    prefix: str, sheets: CrosstabSheets, report: DataFrame
) -> dict[str, DataFrame]:
    return {f"{prefix}_{sheet}": sheets.pick(report, sheet) for sheet in sheets.sources}


def _build_flow_reports(
    summaries: InpatientSummaries, period: Period, materialize: FrameTransform
) -> dict[str, DataFrame]:
    base_reports = [
        flow.admissions_by_ward_and_payer(summaries.admissions),
        flow.discharges_by_ward_and_outcome(summaries.discharges),
        flow.finance_discharges(summaries.discharges),
        flow.finance_patient_days(summaries.days),
    ]
    spark = summaries.days.sparkSession
    admissions, discharges, finance_discharges, finance_days = map_concurrently(
        spark, materialize, base_reports
    )
    return {
        **_split_by_sheet("admissions", flow.ADMISSION_SHEETS, admissions),
        **_split_by_sheet("discharges", flow.DISCHARGE_SHEETS, discharges),
        **_split_by_sheet(
            "finance_discharges", flow.FINANCE_DISCHARGE_SHEETS, finance_discharges
        ),
        **_split_by_sheet(
            "finance_patient_days", flow.FINANCE_DAY_SHEETS, finance_days
        ),
        "admissions_admit_type": flow.admissions_by_admit_type(summaries.admissions),
        "patient_days_ward": flow.patient_days_by_ward_wide(summaries.days, period),
    }


def _build_acuity_reports(
    summaries: InpatientSummaries, period: Period, materialize: FrameTransform
) -> dict[str, DataFrame]:
    stays = summaries.stays
    base_reports = [
        acuity.acuity_mix(stays),
        acuity.acuity_by_department(stays, period),
    ]
    acuity_mix, dept_acuity = map_concurrently(
        stays.sparkSession, materialize, base_reports
    )
    acuity_keys = ["acuity", MONTH]
    dept_keys = ["acuity", "dept_name", MONTH]
    return {
        "acuity_patient_days": acuity_mix.select(*acuity_keys, "patient_days"),
        "acuity_share": acuity_mix.select(*acuity_keys, "share", "share_text"),
        "acuity_stay_length": acuity_mix.dropna(subset=acuity_keys).select(
            *acuity_keys, "cases", "alos"
        ),
        "acuity_dept_patient_days": dept_acuity.select(*dept_keys, "patient_days"),
        "acuity_dept_share": dept_acuity.select(*dept_keys, "share"),
        "acuity_dept_stay_length": dept_acuity.dropna(subset=acuity_keys).select(
            *dept_keys, "alos"
        ),
    }


def _build_bed_reports(
    summaries: InpatientSummaries,
    bed_days: DataFrame,
    period: Period,
    materialize: FrameTransform,
) -> dict[str, DataFrame]:
    base_reports = [
        beds.beds_in_service(bed_days),
        beds.stay_length_by_department(summaries.days, summaries.discharges),
    ]
    beds_in_service, stay_lengths = map_concurrently(
        bed_days.sparkSession, materialize, base_reports
    )
    average_beds = beds_in_service.dropna(subset=[MONTH]).drop("bed_days")
    return {
        **_split_by_sheet(
            "bed_days", beds.BED_SHEETS, beds_in_service.drop("avg_beds")
        ),
        **_split_by_sheet("average_beds", beds.BED_SHEETS, average_beds),
        **_split_by_sheet("stay_length", beds.STAY_SHEETS, stay_lengths),
        "stay_length_ward": beds.stay_length_by_ward(
            summaries.days, summaries.discharges
        ),
        "occupancy_ward": beds.occupancy_by_ward(summaries.days, bed_days),
        "occupancy_class": beds.occupancy_by_class(summaries.days, bed_days, period),
    }


def build_daily_reports(summaries: InpatientSummaries) -> dict[str, DataFrame]:
    discharges = summaries.daily_discharges
    census = summaries.daily_census
    return {
        "daily_discharges": flow.daily_counts(
            discharges, "disch_date", "ward", "discharges"
        ),
        "daily_census": flow.daily_counts(census, "stay_date", "ward", "patient_days"),
    }


def ministry_forms(
    summaries: InpatientSummaries, code_maps: CodeMaps, detail_period: Period
) -> dict[str, DataFrame]:
    """Build the ministry forms from the first month of ``detail_period`` onward."""
    is_reporting_month = F.col(MONTH) >= detail_period.start.replace(day=1)
    monthly_summaries = (summaries.admissions, summaries.discharges, summaries.days)
    admissions, discharges, patient_days = (
        df.filter(is_reporting_month) for df in monthly_summaries
    )
    return {
        "form_f09_admissions": forms.f09_admissions(admissions, code_maps),
        "form_f09_discharges": forms.f09_discharges(discharges, code_maps),
        "form_f09_deaths": forms.build_f09_deaths(discharges, code_maps),
        "form_f10_patient_days": forms.build_f10_patient_days(patient_days),
        "form_f03_lodger_admissions": forms.build_f03_lodger_admissions(
            admissions, code_maps
        ),
        "form_f03a_lodger_days": forms.build_f03a_lodger_days(patient_days, code_maps),
    }
