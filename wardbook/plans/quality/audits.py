"""Completeness and consistency checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label, month_start
from wardbook.functions.inpatient_rules import is_inpatient
from wardbook.functions.text import constant
from wardbook.operators.crosstab import MONTH, union_by_name, sum_by
from wardbook.operators.ranking import deduplicate_by_key
from wardbook.sources.schemas import EVENT_DATE_COLUMNS
from wardbook.sources.tables import Tables

# Coded columns used in report lookups, by table, and the code map that should cover each column.
MAPPED_COLUMNS = {
    "admissions": {"adm_cls": "class_abc", "adm_dept_ou": "moh_dept_adm"},
    "discharges": {"disch_class": "class_abc", "dept_ou": "dept_name"},
    "inflight": {
        "class": "class_abc",
        "dept_ou": "dept_name",
        "trt_cat": "acuity",
        "ward": "ward_cls",
    },
    "surgeries": {"cls": "class_abc"},
    "soc_visits": {"class": "class_abc", "referral_hospital": "f04_source"},
    "bed_status": {"ward": "nrs_ou"},
}


def count_nulls(df: DataFrame, table: str) -> DataFrame:
    """Count nulls per column and month in a single pass, omitting zero counts."""
    non_null_counts = [F.count(name).alias(name) for name in df.columns]
    null_count = F.col("row_count") - F.col("filled")
    return (
        df.groupBy(month_start(EVENT_DATE_COLUMNS[table]).alias(MONTH))
        .agg(F.count("*").alias("row_count"), *non_null_counts)
        .unpivot([MONTH, "row_count"], df.columns, "column_name", "filled")
        .filter(null_count > 0)
        .select(
            F.lit(table).alias("table_name"),
            month_label(MONTH).alias(MONTH),
            "column_name",
            null_count.alias("null_count"),
            "row_count",
            F.try_divide(null_count, "row_count").alias("null_share"),
        )
    )


def _count_codes(df: DataFrame, table: str) -> DataFrame:
    column_to_map = MAPPED_COLUMNS[table]
    map_name = F.try_element_at(
        constant(column_to_map, "map<string,string>"), "column_name"
    )
    codes = df.unpivot([], list(column_to_map), "column_name", "code")
    counts = codes.groupBy("column_name", "code").agg(F.count("*").alias("row_count"))
    return counts.withColumns({"table_name": F.lit(table), "map_name": map_name})


def find_unmapped_codes(tables: Tables) -> DataFrame:
    """Return codes that have no label. Rows are aggregated by code before the lookup join."""
    counts = union_by_name(
        *(_count_codes(tables.read(table), table) for table in MAPPED_COLUMNS)
    )
    table_rows = F.sum("row_count").over(
        Window.partitionBy("table_name", "column_name")
    )
    entries = tables.code_maps.first_entries().withColumn("entered", F.lit(True))
    reason = (
        F.when(F.isnull("code"), "null_code")
        .when(F.isnull("entered"), "no_entry")
        .otherwise("no_label")
    )
    return (
        counts.withColumn("table_rows", table_rows)
        .join(entries, ["map_name", "code"], "left")
        .filter(F.isnull("label"))
        .withColumns(
            {"reason": reason, "row_share": F.try_divide("row_count", "table_rows")}
        )
        .select(
            "table_name",
            "column_name",
            "code",
            "map_name",
            "reason",
            "row_count",
            "row_share",
        )
    )


def repeated_codes(entries: DataFrame) -> DataFrame:
    """Return all entries for codes duplicated in a map, flagging the active one as ``in_force``."""
    duplicate_codes = (
        entries.groupBy("map_name", "code")
        .agg(F.count("*").alias("entries"), F.min("entry_no").alias("first_entry"))
        .filter(F.col("entries") > 1)
    )
    is_active = (F.col("entry_no") == F.col("first_entry")).alias("in_force")
    duplicate_entries = entries.join(duplicate_codes, ["map_name", "code"])
    return duplicate_entries.select("map_name", "code", "entry_no", "label", is_active)


def find_census_discrepancies(
    discharges: DataFrame, census: DataFrame, admissions: DataFrame
) -> DataFrame:
    """Return stays whose census rows do not match their dates or whose admission count is not 1.

    Missing nights are computed as length of stay minus observed nights, which avoids exploding
    each stay into one row per day.
    """
    has_valid_dates = F.col("adm_date") <= F.col("disch_date")
    valid_discharges = discharges.filter(is_inpatient("disch_status") & has_valid_dates)
    stays = deduplicate_by_key(valid_discharges, ["case_no"], "load_seq")
    events = union_by_name(
        census.select("case_no", "inflight_date", F.lit(1).alias("census_rows")),
        admissions.select("case_no", F.lit(1).alias("admission_rows")),
    )
    daily_counts = sum_by(
        events, ["case_no", "inflight_date"], ["census_rows", "admission_rows"]
    )

    day = F.col("inflight_date")
    census_rows = F.col("census_rows")
    daily_stay_rows = F.when(
        (day >= F.col("adm_date")) & (day < F.col("disch_date")), census_rows
    )
    observed_nights = F.count(daily_stay_rows)
    rows_in_stay = F.zeroifnull(F.sum(daily_stay_rows))
    reconciliation = (
        stays.join(daily_counts, "case_no", "left")
        .withColumn("nights", F.datediff("disch_date", "adm_date"))
        .groupBy("case_no", "nights")
        .agg(
            (F.col("nights") - observed_nights).alias("missing_nights"),
            (rows_in_stay - observed_nights).alias("repeated_rows"),
            (F.zeroifnull(F.sum(census_rows)) - rows_in_stay).alias("stray_rows"),
            F.zeroifnull(F.sum("admission_rows")).alias("admission_rows"),
        )
    )
    has_census_mismatch = (
        F.greatest("missing_nights", "repeated_rows", "stray_rows") > 0
    )
    return reconciliation.filter(has_census_mismatch | (F.col("admission_rows") != 1))
