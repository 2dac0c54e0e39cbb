"""Jobs and reports, with one package per subject area.

Each package's ``queries`` module defines its named queries: functions that take a SparkSession and
a data directory and return a DataFrame. Its ``sql`` directory holds the equivalent DuckDB SQL, which
the tests use as the reference implementation.
"""
