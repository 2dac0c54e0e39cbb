"""Fact tables for the procedure, clinic and urgent-care reports.

As with inpatient facts, only the classified variants require code maps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.functions import ambulatory_rules as rules
from wardbook.functions.clock import month_start
from wardbook.period import Period
from wardbook.sources.tables import Tables


def procedures(tables: Tables, period: Period | None = None) -> DataFrame:
    return tables.read("surgeries", period).withColumns(
        {
            "setting": rules.procedure_setting(),
            "specialty": rules.specialty(),
            "operation_table": rules.operation_table(),
            "month": month_start("operation_date"),
            "procedure_count": F.lit(1),
        }
    )


def load_classified_procedures(
    tables: Tables, period: Period | None = None
) -> DataFrame:
    procedure_facts = procedures(tables, period)
    labelled = tables.code_maps.with_labels(
        procedure_facts, "cls", "class_abc", "resident_type"
    )
    return labelled.withColumn("pat_class", rules.procedure_class(F.col("class_abc")))


def load_attended_visits(tables: Tables, period: Period | None = None) -> DataFrame:
    attended = tables.read("soc_visits", period).filter(rules.is_attended_visit())
    return attended.withColumns(
        {
            "visit_tag": rules.visit_tag(),
            "telehealth": rules.telehealth(),
            "age_group": rules.age_group(),
            "month": month_start("visit_date"),
            "visits": F.lit(1),
        }
    )


def load_classified_visits(tables: Tables, period: Period | None = None) -> DataFrame:
    code_maps = tables.code_maps
    visits = code_maps.with_labels(
        load_attended_visits(tables, period), "class", "class_abc", "resident_moh"
    )
    return code_maps.with_membership(
        visits, "attn_mcr", "cardiologist", "psychiatrist"
    ).withColumns(
        {
            "clinic": rules.clinic(F.col("cardiologist"), F.col("psychiatrist")),
            "pat_class": rules.visit_class(F.col("class_abc")),
            "referral_group": rules.visit_referral_group(),
        }
    )


def urgent_visits(tables: Tables, period: Period | None = None) -> DataFrame:
    attended = tables.read("ucc_visits", period).filter(rules.is_not_cancelled())
    return attended.withColumns(
        {
            "age_group": rules.age_group(),
            "month": month_start("visit_date"),
            "visits": F.lit(1),
        }
    )


class AmbulatoryFacts(NamedTuple):
    """Procedure, clinic-visit and urgent-care fact tables for one reporting period."""

    procedures: DataFrame
    visits: DataFrame
    urgent: DataFrame

    @classmethod
    def of(cls, tables: Tables, period: Period) -> AmbulatoryFacts:
        """Load the fact tables. Only procedures and urgent care include the current month."""
        return cls(
            load_classified_procedures(tables, period.open_ended()),
            load_classified_visits(tables, period),
            urgent_visits(tables, period.open_ended()),
        )
