"""Waiting times for consultations and for surgery."""
