"""Longitudinal patient-level indicators."""
