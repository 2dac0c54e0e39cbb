"""Hospital activity statistics on Spark: from raw extracts to published reports."""

from wardbook.period import Period
from wardbook.sources.tables import Tables

__all__ = ["Period", "Tables"]
