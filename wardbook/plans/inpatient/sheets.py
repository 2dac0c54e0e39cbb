"""Sheet exports of the ministry forms, daily ward reports and access review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.operators import layout
from wardbook.operators.crosstab import MONTH, union_by_name
from wardbook.period import Period
from wardbook.plans.access_review import progress
from wardbook.plans.access_review.printed_grid import write_review_matrix
from wardbook.plans.inpatient import pack
from wardbook.sources.csv_files import write_csv
from wardbook.sources.tables import Tables
from wardbook.workspace import map_concurrently, materialize_summary, scratch_folder


def _report_to_cells(name: str, report: DataFrame) -> DataFrame:
    """Convert a report to sheet cells.

    Apart from the month, columns must be ordered as row label, header levels, then measure.
    """
    row_col, *header_cols, measure = report.drop(MONTH).columns
    return layout.to_sheet_cells(
        report, name, row_col, header_cols, measure, name in pack.MONTHLY_REPORT_NAMES
    )


def publish_sheets(tables: Tables, period: Period, output_dir: str) -> DataFrame:
    """Write each sheet as CSV to ``<output_dir>/<sheet>/period=<label>``; return the cell grid."""
    spark = tables.spark
    with scratch_folder(spark, "sheets") as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            return materialize_summary(df, scratch_dir)

        summaries = pack.build_summaries(
            tables, period, period, scratch_dir, by_case=False
        )
        reports = pack.ministry_forms(summaries, tables.code_maps, period)
        reports |= pack.build_daily_reports(summaries)
        cells = map_concurrently(
            spark,
            lambda name: materialize(_report_to_cells(name, reports[name])),
            reports,
        )
        grid = materialize_summary(layout.to_grid(union_by_name(*cells)))

        def write_sheet(name: str) -> None:
            page = layout.to_page(grid.filter(F.col("sheet") == name))
            write_csv(page, f"{output_dir}/{name}/period={period.label}", replace=True)

        map_concurrently(spark, write_sheet, reports)
        review_matrix = progress.matrix(
            progress.extract_owner_files(tables.read("review_files")), scratch_dir
        )
        write_review_matrix(review_matrix, output_dir, period.label)
    return grid
