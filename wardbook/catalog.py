"""Registry of all public query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wardbook.plans.access_review import queries as access_review
from wardbook.plans.ambulatory import queries as ambulatory
from wardbook.plans.ingest import queries as ingest
from wardbook.plans.inpatient import queries as inpatient
from wardbook.plans.planning import queries as planning
from wardbook.plans.quality import queries as quality
from wardbook.plans.scorecard import queries as scorecard
from wardbook.plans.waiting import queries as waiting
from wardbook.streaming import queries as streaming

QUERY_MODULES = (
    ingest,
    inpatient,
    ambulatory,
    scorecard,
    waiting,
    quality,
    access_review,
    planning,
    streaming,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
