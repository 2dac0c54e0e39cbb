"""Attendance reports and ministry forms for specialist clinics and urgent care."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.operators.crosstab import (
    MONTH,
    CrosstabSheets,
    aggregate_non_null_cells,
    crosstab,
    union_by_name,
    sum_exprs,
)
from wardbook.operators.grids import align_to_form_lines
from wardbook.sources.code_maps import CodeMaps

VISIT_MEASURES = ["visits"]
SERVICE_LABELS = ["visit_tag", "clinical_dept", "sub_specialty"]
RESIDENCY_LEVELS = ["resident_moh", "telehealth", "visit_tag", "pat_class"]

ATTENDANCE_SHEETS = CrosstabSheets(
    [*SERVICE_LABELS, "clinic", "pat_class"],
    {
        "dept": [*SERVICE_LABELS, "clinic", "pat_class"],
        "tag": ["visit_tag", None, None, "clinic", "pat_class"],
        "clinic": [None, None, None, "clinic", "pat_class"],
    },
)
URGENT_CARE_SHEETS = CrosstabSheets(
    ["code", "detail"],
    {
        "arrival": ["pacs", "arrival_mode"],
        "outcome": ["pacs", "case_end_type"],
        "diagnosis": ["pri_diag_code", "pri_diag_desc"],
    },
)


def attendance(visits: DataFrame) -> DataFrame:
    return ATTENDANCE_SHEETS.crosstab(visits, VISIT_MEASURES)


def visits_by_referral_group(visits: DataFrame) -> DataFrame:
    return crosstab(
        visits, [*SERVICE_LABELS, "referral_group", "pat_class"], VISIT_MEASURES
    )


def visits_by_referral_detail(visits: DataFrame) -> DataFrame:
    referrer_cols = ["referral_type", "referral_hospital", "pat_class"]
    return crosstab(
        visits, [*SERVICE_LABELS, "telehealth"], VISIT_MEASURES, referrer_cols
    )


def visits_by_demographics(visits: DataFrame) -> DataFrame:
    return crosstab(
        visits, ["visit_tag", "telehealth", "age_group", "sex", "race"], VISIT_MEASURES
    )


def visits_by_residency(visits: DataFrame) -> DataFrame:
    return crosstab(visits, RESIDENCY_LEVELS, VISIT_MEASURES)


def urgent_care_attendance(urgent_visits: DataFrame) -> DataFrame:
    return URGENT_CARE_SHEETS.crosstab(urgent_visits, VISIT_MEASURES)


def _fill_form(
    cells: DataFrame, code_maps: CodeMaps, form: str, levels: Sequence[str]
) -> DataFrame:
    lines = align_to_form_lines(
        cells, "form_line", code_maps.lines(form), F.array(*levels), [MONTH], "visits"
    )
    return lines.fillna(0, VISIT_MEASURES)


def f12_residency(residency_report: DataFrame, code_maps: CodeMaps) -> DataFrame:
    """Build form F12 from the ``visits_by_residency`` report, excluding its total rows."""
    return _fill_form(
        residency_report.dropna(), code_maps, "f12_line", RESIDENCY_LEVELS
    )


def f04_referral_sources(
    visits: DataFrame, code_maps: CodeMaps, new_only: bool = False
) -> DataFrame:
    """Build form F04. Repeat visits are included unless ``new_only`` is set."""
    if new_only:
        visits = visits.filter(F.col("visit_tag") == "New")
    source_by_type = rules.source_by_referral_type()
    detail = F.when(F.isnotnull(source_by_type), "Not Applicable").otherwise(
        F.col("f04_specific")
    )
    labelled = code_maps.with_labels(
        visits, "referral_hospital", "f04_source", "f04_specific"
    )
    labelled = labelled.withColumns(
        {"source": F.coalesce(source_by_type, "f04_source"), "detail": detail}
    )
    levels = ["source", "detail", "pat_class", "telehealth"]
    return _fill_form(
        aggregate_non_null_cells(labelled, [*levels, MONTH], VISIT_MEASURES),
        code_maps,
        "f04_line",
        levels,
    )


def patient_profiles(visits: DataFrame, urgent_visits: DataFrame) -> DataFrame:
    """Build forms F35 (new clinic visits) and F36 (urgent care), with totals per form and year."""
    demographic_cols = ["age_group", "sex", "race"]
    total_keys = ["form", "year"]
    combined = union_by_name(
        visits.filter(F.col("visit_tag") == "New").withColumn("form", F.lit("F35")),
        urgent_visits.withColumn("form", F.lit("F36")),
    )
    detail_keys = [*total_keys, "telehealth", *demographic_cols]
    cells = (
        combined.withColumn("year", F.year("visit_date"))
        .groupBy(*detail_keys)
        .agg(*sum_exprs(VISIT_MEASURES))
    )
    non_null_cells = cells.dropna(subset=["year", *demographic_cols])
    return non_null_cells.groupingSets([detail_keys, total_keys], *detail_keys).agg(
        *sum_exprs(VISIT_MEASURES)
    )


def urgent_care_diagnoses(urgent_visits: DataFrame) -> DataFrame:
    """Build form F44: yearly urgent-care attendance by diagnosis code."""
    visits_with_year = urgent_visits.withColumn("year", F.year("visit_date"))
    return crosstab(visits_with_year, ["pri_diag_code"], VISIT_MEASURES, ["year"])
