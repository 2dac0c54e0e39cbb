"""Fact tables for the inpatient reports.

Each fact has a base version, which needs no code maps, and a classified version with every label
that reports group by. Catalyst prunes the lookups that a report does not use. Rows with unmapped
codes are kept with a null label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions import inpatient_rules as rules
from wardbook.functions.clock import month_start
from wardbook.functions.text import is_not_in
from wardbook.operators.crosstab import union_by_name
from wardbook.period import Period
from wardbook.sources.code_maps import CodeMaps
from wardbook.sources.tables import Tables

# Maps each patient-day column to the admission column that supplies it for same-day stays.
SAME_DAY_COLUMNS = {
    "case_no": "case_no",
    "ext_pat_id": "ext_pat_id",
    "stay_date": "disch_date",
    "ward": "disch_nrs_ou",
    "dept_ou": "disch_dept_ou",
    "class": "disch_cls",
    "trt_cat": "adm_trt_cat",
    "accom_category": "adm_acmd_cat",
}


def load_inpatient_admissions(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    return tables.read("admissions", period).filter(rules.is_inpatient("adm_status"))


def to_admission_facts(admissions: DataFrame) -> DataFrame:
    return admissions.withColumns(
        {
            "ward": rules.admitting_ward(),
            "paying_status": rules.paying_status(),
            "month": month_start("adm_date"),
            "admissions": F.lit(1),
        }
    )


def load_ward_admissions(tables: Tables, period: Period | None = None) -> DataFrame:
    """Load inpatient admissions to wards, excluding short-stay units."""
    return to_admission_facts(load_inpatient_admissions(tables, period)).filter(
        is_in_ward()
    )


def is_in_ward() -> Column:
    return rules.is_inpatient_ward("ward")


def load_classified_admissions(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    return classify_admissions(load_ward_admissions(tables, period), tables.code_maps)


def classify_admissions(admissions: DataFrame, code_maps: CodeMaps) -> DataFrame:
    admissions = code_maps.with_labels(admissions, "adm_cls", "resident_type")
    admissions = code_maps.with_labels(
        admissions, "adm_dept_ou", "dept_name", moh_dept="moh_dept_adm"
    )
    admissions = code_maps.with_labels(
        admissions, "disch_dept_ou", discharging_moh_dept="moh_dept_disch"
    )
    return admissions.withColumns(
        {
            "admit_type": rules.admit_type(),
            "admit_sub_type": rules.admit_sub_type(),
            "care_class": rules.care_class("wish_cls", "adm_acmd_cat", "adm_trt_cat"),
        }
    )


def load_inpatient_discharges(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    return tables.read("discharges", period).filter(rules.is_inpatient("disch_status"))


def to_discharge_facts(discharges: DataFrame) -> DataFrame:
    return discharges.withColumns(
        {
            "ward": F.col("nrs_ou"),
            "within_24h": F.col("discharge_w_in_24_hrs").eqNullSafe("X"),
            "month": month_start("disch_date"),
            "discharges": F.lit(1),
            "deaths": rules.is_death().cast("int"),
        }
    )


def load_ward_discharges(tables: Tables, period: Period | None = None) -> DataFrame:
    """Load inpatient discharges from wards, excluding short-stay units."""
    return to_discharge_facts(load_inpatient_discharges(tables, period)).filter(
        is_in_ward()
    )


def load_classified_discharges(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    return classify_discharges(load_ward_discharges(tables, period), tables.code_maps)


def classify_discharges(discharges: DataFrame, code_maps: CodeMaps) -> DataFrame:
    return _with_common_labels(discharges, code_maps, "disch_class").withColumns(
        {
            "care_class": rules.discharge_care_class("class_abc"),
            "referral_group": rules.discharge_referral_group(),
        }
    )


def to_patient_day_rows(
    census: DataFrame, admissions: DataFrame, *extra_columns: Column
) -> DataFrame:
    """Union all census rows and admissions into the patient-day schema, without filtering.

    Admission rows include ``extra_columns``, and have a non-null ``origin`` only for same-day stays.
    """
    census_rows = census.withColumnRenamed("inflight_date", "stay_date").select(
        *SAME_DAY_COLUMNS, "los", F.lit("census").alias("origin")
    )
    admission_rows = admissions.select(
        *(F.col(source).alias(name) for name, source in SAME_DAY_COLUMNS.items()),
        F.lit(1).alias("los"),
        F.when(F.col("adm_date") == F.col("disch_date"), "same_day").alias("origin"),
        *extra_columns,
    )
    derived_columns = {"month": month_start("stay_date"), "patient_days": F.lit(1)}
    return union_by_name(census_rows, admission_rows).withColumns(derived_columns)


def is_patient_day() -> Column:
    return F.isnotnull("origin") & is_not_in("ward", *rules.WARDS_WITHOUT_PATIENT_DAYS)


def patient_days(tables: Tables, period: Period | None = None) -> DataFrame:
    """Load one row per census night, plus one per same-day stay missed by the midnight census."""
    df = to_patient_day_rows(
        tables.read("inflight", period), load_inpatient_admissions(tables, period)
    )
    return df.filter(is_patient_day())


def load_classified_patient_days(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    return classify_patient_days(patient_days(tables, period), tables.code_maps)


def classify_patient_days(df: DataFrame, code_maps: CodeMaps) -> DataFrame:
    recorded_bed_class = F.nullif("accom_category", F.lit("OTHER"))
    return code_maps.with_labels(
        _with_common_labels(df, code_maps, "class"), "ward", "ward_cls"
    ).withColumns(
        {
            "care_class": rules.care_class("class_abc", "accom_category", "trt_cat"),
            "care_class_moh": rules.care_class(
                "class_moh", "accom_category", "trt_cat"
            ),
            "bed_class": F.coalesce(recorded_bed_class, "ward_cls"),
        }
    )


def bed_days(tables: Tables, period: Period | None = None) -> DataFrame:
    """Load beds in service from each site's first message of the day."""
    first_reports = tables.read("bed_status", period).filter(F.col("rep_index") == 0)
    return first_reports.withColumns(
        {"month": month_start("msg_date"), "bed_days": F.col("bis")}
    )


def load_classified_bed_days(tables: Tables, period: Period | None = None) -> DataFrame:
    """Load bed days, mapping the ward names used in messages to ward codes."""
    return tables.code_maps.with_labels(bed_days(tables, period), "ward", ward="nrs_ou")


def _with_common_labels(
    df: DataFrame, code_maps: CodeMaps, paying_class_column: str
) -> DataFrame:
    df = code_maps.with_labels(
        df, paying_class_column, "class_abc", "class_moh", "resident_type"
    )
    df = code_maps.with_labels(df, "dept_ou", "dept_name", "program", "moh_dept")
    return code_maps.with_labels(df, "trt_cat", "acuity")
