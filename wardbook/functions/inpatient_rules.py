"""Business rules for filtering and classifying inpatient stays. Each rule uses its first match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import (
    ColumnOrName,
    as_column,
    contains_any,
    is_not_in,
    starts_with_any,
)

# Status of an admission, discharge or visit that is booked but has not happened.
PLANNED = "P"

# Inpatient admission types, and their emergency and elective subsets.
INPATIENT_TYPES = ("EM", "SD", "DI", "EL", "SO", "TA")
EMERGENCY_TYPES = ("EM", "DI")
ELECTIVE_TYPES = ("EL", "SD")

# Short-stay units are excluded from inpatient admissions and discharges. The first two are also
# excluded from patient days. The last two should have no overnight stays.
SHORT_STAY_WARDS = ("LWEDTU", "LWASW", "LWDSW")
WARDS_WITHOUT_PATIENT_DAYS = ("LWEDTU", "LWASW")
DAY_WARDS = ("LWASW", "LWDSW")
ISOLATION_WARD_PREFIXES = ("LW8", "LW9")

SUBSIDISED_CLASSES = ("B2", "B2P", "C", "CP")

# The only external hospital that finance reports as a separate referral source.
PARTNER_HOSPITAL = "Tarnwick University Hospital"
PARTNER_LABEL = "TUH"
OTHER_HOSPITALS = "Other inter-Hosp trf"
OTHER_REFERRERS = "Others"


def has_inpatient_type() -> Column:
    return contains_any("adm_type", INPATIENT_TYPES)


def is_inpatient(status_col: str) -> Column:
    """Return whether the row is an actual (not planned) inpatient admission or discharge."""
    return has_inpatient_type() & is_not_in(status_col, PLANNED)


def is_emergency_or_elective() -> Column:
    return contains_any("adm_type", (*EMERGENCY_TYPES, *ELECTIVE_TYPES))


def is_inpatient_ward(ward: ColumnOrName) -> Column:
    """Match non-null wards other than short-stay units and their annexes, such as ``LWASW2``."""
    return ~contains_any(ward, SHORT_STAY_WARDS)


def admitting_ward() -> Column:
    """Return the admitting unit if it is an inpatient ward, otherwise the current ward."""
    unit = F.col("adm_nrs_ou")
    is_ward = unit.startswith("LW") & ~unit.isin(*SHORT_STAY_WARDS)
    return F.when(is_ward, unit).otherwise(F.col("current_ward"))


def admit_type() -> Column:
    return (
        F.when(starts_with_any("adm_type", EMERGENCY_TYPES), "Emergency")
        .when(starts_with_any("adm_type", ELECTIVE_TYPES), "Elective")
        .otherwise("Other Adm Types")
    )


def admit_sub_type() -> Column:
    """Return the admission type, or ``SOC`` for emergencies referred by in-house clinics."""
    adm_type = F.col("adm_type")
    from_clinic = (adm_type == "EM") & F.col("ref_hosp_1").contains(
        "Intra-Dept referral SOC"
    )
    return F.when(from_clinic, "SOC").otherwise(adm_type)


def paying_status() -> Column:
    return F.when(F.col("adm_cls").isin(*SUBSIDISED_CLASSES), "Sub").otherwise("Paying")


def _critical_care_class(treatment_col: str) -> Column:
    category = F.col(treatment_col)
    return F.when(category.startswith("CCU"), "ICU").when(
        category.startswith("HD"), "HD"
    )


def care_class(
    paying_class: ColumnOrName, accommodation_col: str, treatment_col: str
) -> Column:
    """Return the isolation, ICU or high-dependency class, falling back to the paying class."""
    isolation = F.when(F.col(accommodation_col) == "ISO", "ISO")
    return F.coalesce(
        isolation, _critical_care_class(treatment_col), as_column(paying_class)
    )


def discharge_care_class(paying_class: ColumnOrName) -> Column:
    """Like ``care_class``, but infer isolation from the ward, as discharges have no bed data."""
    isolation = F.when(starts_with_any("nrs_ou", ISOLATION_WARD_PREFIXES), "ISO")
    return F.coalesce(
        isolation, _critical_care_class("trt_cat"), as_column(paying_class)
    )


def is_death() -> Column:
    return F.coalesce(F.col("discharge_type_text").startswith("Death"), F.lit(False))


def discharge_referral_group(column: str = "referring_hospital_text") -> Column:
    referrer = F.col(column)
    return (
        F.when(referrer.contains("Intra-Dept referral A&E"), "Intra-A&E")
        .when(referrer.contains("Intra-Dept referral SOC"), "Intra-SOC")
        .when(referrer.contains(PARTNER_HOSPITAL), PARTNER_LABEL)
        .when(referrer.contains("Hospital"), OTHER_HOSPITALS)
        .otherwise(OTHER_REFERRERS)
    )


def is_lodger(
    patient_class_col: str, bed_class_col: str, classes: tuple[str, ...]
) -> Column:
    """Return whether a patient in ``classes`` occupies an A1, B1 or B2 bed of a different class."""
    return (
        contains_any(patient_class_col, classes)
        & contains_any(bed_class_col, ("A1", "B1", "B2"))
        & (F.col(patient_class_col) != F.col(bed_class_col))
    )
