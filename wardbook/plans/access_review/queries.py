"""Named access-review queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardbook.period import DEFAULT_RUN_DATE
from wardbook.plans.access_review import progress
from wardbook.plans.access_review.printed_grid import write_review_matrix
from wardbook.sources.reports import publish
from wardbook.sources.tables import Tables
from wardbook.workspace import (
    map_concurrently,
    materialize_summary,
    new_work_path,
    scratch_folder,
)


def access_review_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the review's summary, matrix and per-category lists; return the summary."""
    files = progress.extract_owner_files(Tables(spark, data_dir).read("review_files"))
    report_dir = output_dir or new_work_path(spark, "access-review")
    with scratch_folder(spark, "review-files") as scratch_dir:
        files, builders = materialize_summary(files, scratch_dir), [
            progress.matrix,
            progress.lists,
        ]
        matrix, lists = map_concurrently(
            spark, lambda build: build(files, scratch_dir), builders
        )
        reports = {
            "access_review_summary": progress.summary(files, run_date),
            "access_review_matrix": matrix,
            "access_review_lists": lists,
        }
        partition_by = {"access_review_lists": "category"}
        order_by = {"access_review_matrix": [matrix["owner_position"]]}
        published = publish(
            reports, report_dir, run_date.isoformat(), partition_by, order_by
        )
    return published["access_review_summary"]


def access_review_matrix(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each owner's status and link per category, ranked by most pending files."""
    matrix = progress.matrix(
        progress.extract_owner_files(Tables(spark, data_dir).read("review_files"))
    )
    write_review_matrix(
        matrix,
        output_dir or new_work_path(spark, "access-review"),
        run_date.isoformat(),
    )
    return matrix


def access_review_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files numbered within each category, pending files first."""
    return progress.lists(
        progress.extract_owner_files(Tables(spark, data_dir).read("review_files"))
    )
