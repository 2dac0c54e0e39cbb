"""Monthly inpatient forms submitted to the health ministry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions.inpatient_rules import is_lodger
from wardbook.operators.crosstab import MONTH, aggregate_non_null_cells, crosstab
from wardbook.operators.grids import align_to_form_lines
from wardbook.sources.code_maps import CodeMaps


def _aggregate_by_listed_specialty(
    facts: DataFrame, code_maps: CodeMaps, header_cols: Sequence[str], measure: str
) -> DataFrame:
    """Aggregate ``measure`` by specialty, month and ``header_cols``.

    Each header combination in the data gets exactly the specialties on the ministry's list.
    """
    cells = aggregate_non_null_cells(
        facts, ["moh_dept", MONTH, *header_cols], [measure]
    )
    form_lines = code_maps.lines("specialty").select("code", "code")
    return align_to_form_lines(
        cells, "moh_dept", form_lines, F.col("moh_dept"), [MONTH, *header_cols], measure
    )


def f09_admissions(admissions: DataFrame, code_maps: CodeMaps) -> DataFrame:
    return _aggregate_by_listed_specialty(
        admissions, code_maps, ["resident_type", "care_class"], "admissions"
    )


def f09_discharges(discharges: DataFrame, code_maps: CodeMaps) -> DataFrame:
    return _aggregate_by_listed_specialty(
        discharges, code_maps, ["resident_type", "care_class"], "discharges"
    )


def build_f09_deaths(discharges: DataFrame, code_maps: CodeMaps) -> DataFrame:
    return _aggregate_by_listed_specialty(
        discharges, code_maps, ["resident_type"], "deaths"
    )


def build_f10_patient_days(patient_days: DataFrame) -> DataFrame:
    moh_class_df = patient_days.withColumn("care_class", F.col("care_class_moh"))
    header_cols = ["resident_type", "care_class"]
    return crosstab(
        moh_class_df, ["moh_dept"], ["patient_days"], header_cols, within=[MONTH]
    )


def build_f03_lodger_admissions(
    admissions: DataFrame, code_maps: CodeMaps
) -> DataFrame:
    lodgers = admissions.filter(is_lodger("wish_cls", "adm_acmd_cat", ("B2", "C")))
    lodgers_with_dept = lodgers.withColumn(
        "moh_dept", F.coalesce("moh_dept", "discharging_moh_dept")
    )
    header_cols = ["admit_type", "wish_cls", "adm_acmd_cat"]
    return _aggregate_by_listed_specialty(
        lodgers_with_dept, code_maps, header_cols, "admissions"
    )


def build_f03a_lodger_days(patient_days: DataFrame, code_maps: CodeMaps) -> DataFrame:
    lodgers = patient_days.filter(
        is_lodger("class_abc", "bed_class", ("B1", "B2", "C"))
    )
    renamed_df = lodgers.withColumnRenamed("class_abc", "patient_class")
    return _aggregate_by_listed_specialty(
        renamed_df, code_maps, ["patient_class", "bed_class"], "patient_days"
    )
