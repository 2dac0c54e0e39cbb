"""Reporting periods. The run date is always passed in; the library never reads the system clock."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def shift_month(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def month_end(day: date) -> date:
    return shift_month(day, 1) - timedelta(days=1)


def format_month(day: date) -> str:
    return day.isoformat()[:7]


def parse_month(text: str) -> date:
    """Parse an ``mm/yyyy`` string into the first day of that month."""
    match = re.fullmatch(r"(0?[1-9]|1[0-2])/([1-9][0-9]{3})", text.strip())
    if not match:
        raise ValueError(f"expected a month as mm/yyyy, got {text!r}")
    return date(int(match[2]), int(match[1]), 1)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``, open-ended if ``end`` is None."""

    start: date
    end: date | None = None

    def __post_init__(self) -> None:
        if self.end is not None and self.end < self.start:
            raise ValueError(
                f"the period ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of_months(cls, start_month: str | None, end_month: str) -> Period:
        """Build a period of whole months from ``mm/yyyy`` bounds.

        If no start is given, use the twelve months ending with ``end_month``.
        """
        last = parse_month(end_month)
        first = parse_month(start_month) if start_month else shift_month(last, -11)
        return cls(first, month_end(last))

    @classmethod
    def before(cls, run_date: date, months: int = 12) -> Period:
        """Return the last ``months`` complete months before ``run_date``."""
        return cls(shift_month(run_date, -months), month_end(shift_month(run_date, -1)))

    @classmethod
    def quarter_of(cls, day: date) -> Period:
        quarter_start = shift_month(day, -((day.month - 1) % 3))
        return cls(quarter_start, month_end(shift_month(quarter_start, 2)))

    @property
    def last_day(self) -> date:
        if self.end is None:
            raise ValueError("this report needs a period with an end")
        return self.end

    @property
    def months(self) -> list[str]:
        """All months that overlap the period, formatted as ``yyyy-MM``."""
        span = (
            (self.last_day.year - self.start.year) * 12
            + self.last_day.month
            - self.start.month
        )
        return [
            format_month(shift_month(self.start, offset)) for offset in range(span + 1)
        ]

    @property
    def label(self) -> str:
        """The period label for published outputs, e.g. ``2021-12`` or ``2021-01_2021-12``."""
        first = format_month(self.start)
        last = format_month(self.last_day)
        return first if first == last else f"{first}_{last}"

    def last_month(self) -> Period:
        return Period(max(self.start, shift_month(self.last_day, 0)), self.end)

    def open_ended(self) -> Period:
        return Period(self.start)

    def touches(self, month: str) -> bool:
        """Return whether a ``yyyy-MM`` month overlaps the period."""
        return format_month(self.start) <= month <= format_month(self.end or date.max)

    def covers(self, date_col: str) -> Column:
        """Return a date filter for the period that supports Parquet predicate pushdown."""
        day = F.col(date_col)
        return (
            day >= self.start if self.end is None else day.between(self.start, self.end)
        )


# Default as-of date for the named queries when no date or period is provided.
DEFAULT_RUN_DATE = date(2022, 1, 15)
DEFAULT_PERIOD = Period.before(DEFAULT_RUN_DATE)
