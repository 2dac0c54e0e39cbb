"""Month-end close: run all loads, then publish the inpatient reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wardbook.period import Period
from wardbook.plans.ingest.bed_history import load_bed_mails, open_history
from wardbook.plans.ingest.refresh import replay_archive
from wardbook.plans.inpatient.pack import publish_inpatient_pack
from wardbook.sources.bed_mails import CURRENT_LAYOUT
from wardbook.sources.schemas import FEEDS
from wardbook.sources.store import Store
from wardbook.sources.tables import Tables
from wardbook.workspace import map_concurrently

INPATIENT_FEEDS = [FEEDS["admissions"], FEEDS["discharges"], FEEDS["inflight"]]


def close_month(
    tables: Tables, month: str, state_dir: str, output_dir: str
) -> DataFrame:
    """Load extracts and bed emails, publish reports for the twelve months up to ``month`` (mm/yyyy)
    from the refreshed stores, and return the headline figures.

    Each step is atomic and skips completed work, so it is safe to rerun after a failure.
    """
    period = Period.of_months(None, month)

    def load_extracts() -> dict[str, Store]:
        stores = replay_archive(tables, INPATIENT_FEEDS, state_dir)
        return {store.feed.table: store.rows for store in stores}

    def load_beds() -> dict[str, DataFrame]:
        history = open_history(tables.spark, state_dir, tables.opening("bed_status"))
        load_bed_mails(history, tables.read("bed_messages"), CURRENT_LAYOUT)
        return {"bed_status": history.read(period.touches)}

    feeds, beds = map_concurrently(
        tables.spark, lambda load: load(), [load_extracts, load_beds]
    )
    return publish_inpatient_pack(tables.replacing(**feeds, **beds), period, output_dir)
