"""String predicates for codes and names. Matching is case- and whitespace-sensitive."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def all_not_null(columns: Iterable[str]) -> Column:
    return reduce(operator.and_, map(F.isnotnull, columns))


def contains_any(column: ColumnOrName, substrings: Iterable[str]) -> Column:
    """Return whether the column contains any of ``substrings``, or null for null input."""
    text = as_column(column)
    return reduce(
        operator.or_, (F.contains(text, F.lit(substring)) for substring in substrings)
    )


def starts_with_any(column: ColumnOrName, prefixes: Iterable[str]) -> Column:
    text = as_column(column)
    return reduce(
        operator.or_, (F.startswith(text, F.lit(prefix)) for prefix in prefixes)
    )


def is_not_in(column: ColumnOrName, *values: str) -> Column:
    """Return whether the column is null or not in ``values``.

    Unlike SQL's ``NOT IN``, this is true for null, so only explicit matches are filtered out.
    """
    code = as_column(column)
    return F.isnull(code) | ~code.isin(*values)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a typed array or map, possibly empty or nested, that Catalyst folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
