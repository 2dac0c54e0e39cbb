"""DuckDB SQL equivalents of the named queries, for their default periods.

The statements are written independently of the Spark code and favour simplicity over scalability.
The tests validate each query against its statement, and analysts can read them as metric
definitions. Each input table must be registered as a view of the same name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parents[1]
_SHARED_SQL_PATH = Path(__file__).with_name("shared_cohorts.sql")


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("**/sql/*.sql"))}


def build_sql_statement(query_name: str, **tables: str) -> str:
    """Build a self-contained statement. ``tables`` maps extra CTE names to their SELECTs."""
    ctes = [f"{name} AS ({select_sql})" for name, select_sql in tables.items()]
    ctes.append(_SHARED_SQL_PATH.read_text(encoding="utf-8"))
    body = find_sql_files()[query_name].read_text(encoding="utf-8")
    return f"WITH {','.join(ctes)}\nSELECT * FROM (\n{body})"
