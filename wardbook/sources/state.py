"""Paths and schemas of the load jobs' outputs within a data folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardbook.sources.csv_log import CsvLog
from wardbook.sources.schemas import TABLE_SCHEMAS, Feed, columns
from wardbook.sources.store import Store

LEDGER_SCHEMA = columns("file_name run_no:int record_count:bigint")
MAIL_LINE_SCHEMA = (
    columns("message_id:bigint segment_no:int") | TABLE_SCHEMAS["bed_status"]
)
BED_HISTORY_SCHEMA = MAIL_LINE_SCHEMA | columns("hour:int year:int month:int day:int")


def store_path(folder: str, feed: Feed) -> str:
    return f"{folder}/stores/{feed.name}"


def ledger_path(folder: str, feed: Feed) -> str:
    return f"{folder}/ledgers/{feed.name}"


def open_feed_store(spark: SparkSession, feed: Feed, path: str) -> Store:
    """Open a feed's store. Visit feeds also record each row's ``source_file``."""
    schema = TABLE_SCHEMAS[feed.table] | ({"source_file": "string"} if feed.key else {})
    return Store(spark, path, schema, feed.event_date, compression="gzip")


def bed_history(spark: SparkSession, folder: str) -> CsvLog:
    return CsvLog(spark, f"{folder}/bed_history", BED_HISTORY_SCHEMA, "msg_date")
