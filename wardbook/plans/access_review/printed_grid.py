"""CSV export of the review matrix: one row per owner, in rank order, and one column per category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators import layout
from wardbook.sources.csv_files import write_csv
from wardbook.workspace import map_concurrently, materialize_summary, scratch_folder

# Maps each sheet to the column that supplies its cell values. All sheets share the same layout.
SHEET_VALUE_COLUMNS = {"access_review_matrix": "status", "access_review_links": "url"}


def write_review_matrix(matrix: DataFrame, output_dir: str, stamp: str) -> None:
    """Write the status matrix and a matching matrix of links to the owners' files."""
    grid = matrix.select(
        F.lit(1).alias("block_no"),
        F.lit(None).cast("string").alias("block_month"),
        F.col("owner_position").alias("line_no"),
        F.col("owner").alias("line_label"),
        F.row_number()
        .over(Window.partitionBy("owner").orderBy("category"))
        .alias("column_no"),
        F.array("category").alias("heading"),
        *SHEET_VALUE_COLUMNS.values(),
    )
    with scratch_folder(matrix.sparkSession, "review-grid") as scratch_dir:
        grid = materialize_summary(grid, scratch_dir)

        def write_sheet(sheet: str) -> None:
            page = layout.to_page(
                grid.withColumnRenamed(SHEET_VALUE_COLUMNS[sheet], "cell")
            )
            write_csv(page, f"{output_dir}/{sheet}/period={stamp}", replace=True)

        map_concurrently(matrix.sparkSession, write_sheet, SHEET_VALUE_COLUMNS)
