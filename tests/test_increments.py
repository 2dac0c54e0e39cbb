"""Test incremental processing, partition pruning and output sort order."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import arrow_table, settings
from wardbook import Period, Tables
from wardbook.catalog import QUERIES
from wardbook.plans.ingest.bed_history import open_history
from wardbook.sources.reports import publish
from wardbook.sources.schemas import TABLE_SCHEMAS
from wardbook.streaming.ward_census import WardCensus


def nights(*months):
    base_row = {"case_no": "1", "ward": "LW2", "prelim_flag": "N"}
    rows = [base_row | {"inflight_date": date(2021, month, 1)} for month in months]
    return arrow_table(TABLE_SCHEMAS["inflight"], rows)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inflight.parquet").mkdir()
    return tmp_path / "inflight.parquet"


def test_census_batch_rewrites_only_affected_month_partitions(spark, inbox):
    input_dir = str(inbox.parent)
    output_dir = str(inbox.parent / "out")
    for name, batch in (("first", nights(1, 2, 3)), ("second", nights(2))):
        pq.write_table(batch, inbox / f"{name}.parquet")
        census_df = QUERIES["stream_ward_census"](
            spark, input_dir, output_dir, files_per_batch=1
        )
    assert sorted(row.census_rows for row in census_df.collect()) == [1, 1, 2]
    assert WardCensus(spark, output_dir).census.latest().written == ["2021-02"]


def test_stream_fails_on_file_missing_required_column(spark, inbox):
    pq.write_table(nights(1), inbox / "whole.parquet")
    pq.write_table(nights(2).drop_columns("ward"), inbox / "lacking.parquet")
    with pytest.raises(StreamingQueryException, match="lacks the column ward"):
        QUERIES["stream_ward_census"](spark, str(inbox.parent))


def test_bed_history_read_prunes_partitions_outside_period(spark, tmp_path):
    rows = [
        {"site_id": 1, "msg_date": date(2021, month, 1), "bis": month}
        for month in (1, 2, 3)
    ]
    initial_df = spark.createDataFrame(arrow_table(TABLE_SCHEMAS["bed_status"], rows))
    open_history(spark, str(tmp_path), initial_df)
    df = Tables(spark, str(tmp_path)).read(
        "bed_status", Period.of_months("02/2021", "02/2021")
    )
    assert [row.bis for row in df.collect()] == [2]
    assert ["2021-02" in path for path in df.inputFiles()] == [True]


def test_published_report_is_sorted_across_part_files(spark, tmp_path):
    df = (
        spark.range(500)
        .selectExpr("id % 5 AS month", "nullif(id, 7) AS line")
        .repartition(6)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        publish(
            {"report": df}, str(tmp_path), "now", order={"report": [F.desc("month")]}
        )
    files = sorted(tmp_path.glob("report/*/part-*"))
    rows = [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]
    assert len(files) > 3 and len(rows) == 500
    assert rows == sorted(
        rows, key=lambda row: (-row["month"], row["line"] is None, row["line"])
    )
