"""Monthly inpatient reports on admissions, discharges, patient days and beds."""
