"""Data quality audits and lists of cases that need manual review."""
