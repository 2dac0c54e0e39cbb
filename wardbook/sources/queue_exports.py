"""Read the clinic queue system's CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.functions.clock import parse_day_month_year
from wardbook.sources.file_tasks import TextFormat
from wardbook.sources.folders import read_line_blocks, list_files
from wardbook.sources.schemas import TABLE_SCHEMAS, columns, to_ddl

# Five lines of preamble come before the header.
HEADER_LINE_NO = 6

STEP_VALUE_COLUMNS = [
    name
    for name in TABLE_SCHEMAS["queue_steps"]
    if name not in ("step_id", "service_date")
]
EXPORT_SCHEMA = columns(
    f"serial service_date blank {' '.join(STEP_VALUE_COLUMNS)} remark"
)


def read_queue_exports(files: DataFrame) -> DataFrame:
    """Parse each non-empty data line as a service step, keyed by ``delivery_id`` and ``line_no``.

    The system exports missing values as a single space. All other text is preserved, so that
    reports can decide how to handle invalid times.
    """
    line_no = F.col("first_line_no") + F.col("offset")
    cells = F.from_csv(
        "line", to_ddl(EXPORT_SCHEMA), {"escape": '"', "mode": "PERMISSIVE"}
    )
    values = [
        F.when(~F.col(name).isin("", " "), F.col(name)).alias(name)
        for name in STEP_VALUE_COLUMNS
    ]
    service_date = parse_day_month_year("service_date", "/").alias("service_date")
    return (
        read_line_blocks(files, TextFormat("utf-8", errors="replace"))
        .select("*", F.posexplode("lines").alias("offset", "line"))
        .filter((line_no > HEADER_LINE_NO) & (F.col("line") != ""))
        .select("delivery_id", line_no.alias("line_no"), F.inline(F.array(cells)))
        .select("delivery_id", "line_no", service_date, *values)
    )


def load_queue_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Load ``queue_steps`` from a folder of exports, hashing file and line number into ``step_id``."""
    files = list_files(spark, folder)
    steps = read_queue_exports(files).withColumn(
        "step_id", F.xxhash64("delivery_id", "line_no")
    )
    return steps.select(*TABLE_SCHEMAS["queue_steps"])
