"""Filter and classification rules for clinic visits, procedures and urgent-care attendances."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.clock import elapsed_seconds
from wardbook.functions.inpatient_rules import PARTNER_HOSPITAL, PARTNER_LABEL, PLANNED
from wardbook.functions.text import contains_any, is_not_in

# Visit type codes for consultations, with the first-visit and telehealth subsets.
CONSULTATION_TYPES = ("FV", "RV", "FW", "RW", "DF", "DR", "FD", "RD")
NEW_VISIT_TYPES = ("FV", "FW", "DF", "FD")
TELEHEALTH_TYPES = ("DF", "FD", "DR", "RD")

# Admission types for procedures, the types excluded from theatre time, and the units with theatres.
DAY_PROCEDURE_TYPES = ("DS", "ES", "DO")
INPATIENT_PROCEDURE_TYPES = ("DI", "SD", "EM", "EL")
NON_THEATRE_TYPES = ("DO", "ES")
THEATRE_UNITS = ("Day Surgery OT", "Main Operating Theatre")
TURNAROUND_MINUTES = 15

# Sub-specialties that roll up to a single discipline run by two programs.
SURGICAL_DISCIPLINES = {
    "General Surgery": ("Fast General Surgery", "Chronic General Surgery"),
    "Orthopaedic": ("HA General Orthopaedic", "HA Adult Reconstruction"),
}
# The two medical departments are reported separately, but a doctor may work in both.
RELATED_DEPARTMENTS = SURGICAL_DISCIPLINES | {"Fast Medicine": ("Chronic Medicine",)}

# General practitioner (GP) referral types, truncated as they appear in the source system.
GP_TYPE_SUBSTRINGS = ("GP", "CommHlth Assist", "Pte Practitione")
FORM_GP_TYPES = ("Direct Access G", "Direct Access GP", "Pte Practitione")


def is_charged_visit() -> Column:
    """Match visits that took place and are not marked as non-consultations."""
    return is_not_in("status", PLANNED) & is_not_in("trt_cat", "NC")


def is_consultation() -> Column:
    return is_not_in("trt_cat", "NC") & F.col("visit_type").isin(*CONSULTATION_TYPES)


def is_attended_visit() -> Column:
    return is_not_in("status", PLANNED) & is_consultation()


def is_not_cancelled() -> Column:
    return is_not_in("att_phy_name", "CANCELLATION")


def visit_tag() -> Column:
    """Classify an attended visit as ``New`` or ``Repeat``."""
    return F.when(F.col("visit_type").isin(*NEW_VISIT_TYPES), "New").otherwise("Repeat")


def telehealth() -> Column:
    is_remote = F.col("visit_type").isin(*TELEHEALTH_TYPES)
    return F.when(is_remote, "TeleHealth").otherwise("Not TeleHealth")


def clinic(is_cardiologist: Column, is_psychiatrist: Column) -> Column:
    """Return the treating clinic, splitting cardiology and psychiatry out of the shared clinic."""
    return (
        F.when(is_cardiologist, "Cardiology (I-Care)")
        .when(
            is_psychiatrist & (F.col("sub_specialty_id") == "LSCHRO"),
            "Psych Medicine (I-Care)",
        )
        .otherwise(F.col("trt_ou"))
    )


def age_group() -> Column:
    """Bucket age into ``< 1``, ``1-4``, five-year bands to ``80-84``, or ``85+``; null if missing."""
    age = F.col("age")
    band_start = age - age % 5
    return (
        F.when(age < 1, "< 1")
        .when(age < 5, "1-4")
        .when(age >= 85, "85+")
        .otherwise(
            F.concat(
                band_start.cast("string"), F.lit("-"), (band_start + 4).cast("string")
            )
        )
    )


def visit_class(class_abc: Column) -> Column:
    return (
        F.when(class_abc.isin("A1", "Class A"), "Private")
        .when(class_abc == "Subsidized", "Subsidised")
        .otherwise(class_abc)
    )


def procedure_class(class_abc: Column) -> Column:
    return F.when(class_abc == "A1", "Private").otherwise(class_abc)


def subsidy_code() -> Column:
    """Map the class to its waiting-time report code: 1 subsidised, 2 private, others unchanged."""
    paying_class = F.col("class")
    return (
        F.when(paying_class.isin("SUB", "SUBP"), "1")
        .when(paying_class.isin("PTRF", "PTE", "PTEP", "NR"), "2")
        .otherwise(paying_class)
    )


def visit_referral_group() -> Column:
    return (
        F.when(F.col("referral_type").contains("Poly"), "Polyclinics")
        .when(F.col("referral_hospital").contains(PARTNER_HOSPITAL), PARTNER_LABEL)
        .when(contains_any("referral_type", GP_TYPE_SUBSTRINGS), "GP")
        .otherwise("Others")
    )


def source_by_referral_type() -> Column:
    """Return the form F04 source if the referral type alone determines it, otherwise null."""
    referral_type = F.col("referral_type")
    return (
        F.when(referral_type.isin(*FORM_GP_TYPES), "GP")
        .when(referral_type == "Pte Hospital", "Private Hospitals")
        .when(referral_type == "Step-Down Care", "Others")
    )


def procedure_setting() -> Column:
    adm_type = F.col("adm_type")
    day_setting = F.when(adm_type.isin(*DAY_PROCEDURE_TYPES), "day")
    return day_setting.when(adm_type.isin(*INPATIENT_PROCEDURE_TYPES), "inpatient")


def uses_theatre() -> Column:
    return F.col("treatment_ou").isin(*THEATRE_UNITS) & is_not_in(
        "adm_type", *NON_THEATRE_TYPES
    )


def specialty(groups: Mapping[str, Sequence[str]] = SURGICAL_DISCIPLINES) -> Column:
    """Map the sub-specialty to the first group containing it, or leave it unchanged if none does."""
    name = F.col("sub_specialty")
    return F.coalesce(
        *(F.when(name.isin(*members), group) for group, members in groups.items()), name
    )


def operation_table() -> Column:
    """Return the fee table without its grade suffix, e.g. ``3`` for ``3B``."""
    table = F.substring("optable", 1, 1)
    return F.when(table == "M", "Minor Surgical Procedures").when(table != "", table)


def theatre_seconds() -> Column:
    """Return theatre time plus turnaround, in whole seconds so that sums stay exact."""
    return elapsed_seconds("ot_begin_time", "ot_end_time") + TURNAROUND_MINUTES * 60
