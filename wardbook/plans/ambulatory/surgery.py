"""Day-surgery and theatre usage reports, and data quality checks on procedure bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.operators.crosstab import crosstab, union_by_name
from wardbook.operators.ranking import deduplicate_by_key

# These services never perform surgery, so a theatre case assigned to one is a booking error.
NON_SURGICAL_SERVICES = (
    "HA Rehabilitation Med",
    "HA Geriatric Medicine",
    "Palliative Care",
)

DAY_SURGERY_LABELS = (
    "clinical_dept sub_specialty treatment_ou resident_type pat_class".split()
)
IRREGULAR_CASE_COLUMNS = (
    "case_no operation_date sub_specialty treatment_ou surgeon surgeon_mcr_no".split()
)
MISMATCH_COLUMNS = """
    load_seq operation_date case_no sub_specialty specialty treatment_ou surgeon surgeon_mcr_no
    specialty_rows surgeon_rows
""".split()


def day_procedures_and_episodes(procedures: DataFrame) -> DataFrame:
    """Return day procedures plus one episode row per case, taken from its first-loaded procedure."""
    day_procedures = procedures.filter(F.col("setting") == "day")
    first_per_case = deduplicate_by_key(day_procedures, ["case_no"], "load_seq")
    return union_by_name(
        day_procedures, first_per_case.withColumnRenamed("procedure_count", "episodes")
    )


def day_surgery_volume(procedures_and_episodes: DataFrame) -> DataFrame:
    measures = ["procedure_count", "episodes"]
    return crosstab(procedures_and_episodes, DAY_SURGERY_LABELS, measures).fillna(
        0, ["episodes"]
    )


def procedures_by_operation_table(procedures: DataFrame) -> DataFrame:
    form = F.when(F.col("setting") == "inpatient", "F14").when(
        F.col("setting") == "day", "F15"
    )
    labelled = procedures.withColumn("form", form)
    return crosstab(
        labelled, ["specialty", "operation_table"], ["procedure_count"], within=["form"]
    )


def theatre_cases(procedures: DataFrame) -> DataFrame:
    """Return each case's first-loaded theatre procedure, with its theatre time in ``seconds``.

    A case's procedures share one theatre session, so they are deduplicated to avoid double
    counting the time. Cases with invalid times get a duration of 0.
    """
    with_duration = procedures.withColumn(
        "seconds", F.zeroifnull(rules.theatre_seconds())
    )
    return deduplicate_by_key(
        with_duration.filter(rules.uses_theatre()), ["case_no"], "load_seq"
    )


def episodes_and_theatre_cases(procedures: DataFrame) -> DataFrame:
    """Return each case's first day procedure and first theatre procedure using a single shuffle.
    Day rows populate ``episodes``; theatre rows populate ``seconds``, as in ``theatre_cases``.
    """
    kinds = [
        F.when(F.col("setting") == "day", "day"),
        F.when(rules.uses_theatre(), "theatre"),
    ]
    exploded = procedures.withColumn("kind", F.explode(F.array(*kinds))).filter(
        F.isnotnull("kind")
    )
    is_day = F.col("kind") == "day"
    return deduplicate_by_key(exploded, ["case_no", "kind"], "load_seq").withColumns(
        {
            "episodes": F.when(is_day, 1),
            "seconds": F.when(~is_day, F.zeroifnull(rules.theatre_seconds())),
        }
    )


def theatre_minutes(cases: DataFrame) -> DataFrame:
    report = crosstab(cases, ["treatment_ou", "specialty", "treatment_rm"], ["seconds"])
    return report.withColumn("minutes", F.col("seconds") / 60).drop("seconds")


def irregular_theatre_cases(cases: DataFrame) -> DataFrame:
    irregular_cases = cases.filter(F.col("sub_specialty").isin(*NON_SURGICAL_SERVICES))
    return irregular_cases.select(*IRREGULAR_CASE_COLUMNS, "month", "procedure_count")


def irregular_theatre_counts(irregular_cases: DataFrame) -> DataFrame:
    levels = ["surgeon", "surgeon_mcr_no", "sub_specialty", "treatment_ou"]
    return crosstab(
        irregular_cases.withColumnRenamed("procedure_count", "cases"), levels, ["cases"]
    )


def procedures_by_surgeon_and_specialty(procedures: DataFrame) -> DataFrame:
    return crosstab(procedures, ["surgeon", "specialty"], ["procedure_count"])


def surgeon_mismatch_cases(procedures: DataFrame) -> DataFrame:
    """Return procedures in each surgeon's least frequent specialty, breaking ties alphabetically."""
    key_cols = ["surgeon", "specialty"]
    rarest_specialties = (
        procedures.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(F.count("*").alias("specialty_rows"))
        .groupBy("surgeon")
        .agg(
            F.min(F.struct("specialty_rows", "specialty")).alias("rarest"),
            F.sum("specialty_rows").alias("surgeon_rows"),
        )
        .select("surgeon", "rarest.*", "surgeon_rows")
        .filter(F.col("specialty_rows") < F.col("surgeon_rows"))
    )
    return procedures.join(rarest_specialties, key_cols).select(*MISMATCH_COLUMNS)
