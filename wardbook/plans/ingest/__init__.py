"""Ingest extracts and bed emails into the stores, and export stored data."""
