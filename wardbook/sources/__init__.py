"""Readers and writers: tables, code maps, raw extracts, emails, CSV, stores and report folders."""
