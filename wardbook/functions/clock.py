"""Date and time helpers. Invalid input returns null; results ignore the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.text import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400

_HH_MM_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"


def month_start(date: ColumnOrName) -> Column:
    return F.trunc(date, "month")


def month_label(date: ColumnOrName) -> Column:
    return F.date_format(date, "yyyy-MM")


def parse_day_month_year(text: ColumnOrName, separator: str) -> Column:
    """Parse a day-first date such as ``01.02.2022`` or ``1/2/2022``."""
    sep = re.escape(separator)
    pattern = rf"^([0-9]{{1,2}}){sep}([0-9]{{1,2}}){sep}(?!0000)([0-9]{{4}})\z"
    iso_text = F.regexp_replace(text, pattern, "$3-$2-$1")
    return F.when(as_column(text).rlike(pattern), iso_text.try_cast("date"))


def _parse_two_digits(text: ColumnOrName, position: int) -> Column:
    return F.substring(text, position, 2).try_cast("int")


def parse_clock_minutes(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:MM`` time or duration (00:00 to 23:59) into minutes."""
    is_valid = as_column(text).rlike(rf"^{_HH_MM_PATTERN}\z")
    return F.when(
        is_valid, _parse_two_digits(text, 1) * 60 + _parse_two_digits(text, 4)
    )


def parse_clock_seconds(text: ColumnOrName) -> Column:
    """Parse a strict ``HH:MM:SS`` time into seconds since midnight."""
    is_valid = as_column(text).rlike(rf"^{_HH_MM_PATTERN}:[0-5][0-9]\z")
    minutes = _parse_two_digits(text, 1) * 60 + _parse_two_digits(text, 4)
    return F.when(is_valid, minutes * 60 + _parse_two_digits(text, 7))


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds between two times of day, wrapping past midnight if ``end`` is earlier."""
    return F.pmod(
        parse_clock_seconds(end) - parse_clock_seconds(start), F.lit(SECONDS_PER_DAY)
    )


def format_to_second(timestamp: ColumnOrName) -> Column:
    """Format a local timestamp as a string without fractional seconds.

    ``date_trunc`` would convert via the session time zone and merge hours around DST transitions.
    """
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
