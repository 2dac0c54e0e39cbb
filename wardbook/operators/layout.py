"""Format crosstabs for display as vertically stacked blocks of rows with column headings.

A *grid* has one row per ``sheet``, ``block_no``, ``line_no`` and ``column_no`` (numbered from 1),
holding that position's ``block_month``, ``line_label``, ``heading`` and ``cell``. A heading is an
array with one string per level. Totals sort last and have a null label or an empty heading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.operators.crosstab import MONTH, union_by_name

TOTAL_LABEL = "Total"

GRID_COLUMNS = (
    "sheet block_no block_month line_no line_label column_no heading cell".split()
)


def to_sheet_cells(
    report: DataFrame,
    sheet: str,
    line_col: str,
    levels: Sequence[str],
    measure: str,
    monthly: bool,
) -> DataFrame:
    """Convert a crosstab to sheet cells with headings built from the month and ``levels``.

    If ``monthly`` is true, each month gets its own block.
    """
    heading_cols = [MONTH, *levels]
    dtypes = dict(report.dtypes)
    heading_exprs = [F.col(name).cast("string") for name in heading_cols]
    sort_keys = [
        text if dtypes[name] == "string" else F.lpad(text, 20, "0")
        for name, text in zip(heading_cols, heading_exprs, strict=True)
    ]
    is_detail = F.isnotnull(levels[-1])
    return report.select(
        F.lit(sheet).alias("sheet"),
        F.when(F.lit(monthly), F.col(MONTH)).alias("block_month"),
        F.col(line_col).alias("line_label"),
        F.when(is_detail, F.array(*heading_exprs))
        .otherwise(F.array())
        .alias("heading"),
        F.when(is_detail, F.array(*sort_keys)).alias("sort_key"),
        F.col(measure).alias("cell"),
    )


def to_grid(cells: DataFrame) -> DataFrame:
    """Build a dense grid from ``to_sheet_cells`` output, numbering blocks newest first.

    Each line gets every column in its block. ``cells`` is read three times, so materialize it first.
    """
    block_keys = ["sheet", "block_no"]
    newest_first = Window.partitionBy("sheet").orderBy(F.desc("block_month"))
    numbered = cells.withColumn("block_no", F.dense_rank().over(newest_first))
    for rank_col, sort_col in (("line_no", "line_label"), ("column_no", "sort_key")):
        window = Window.partitionBy(*block_keys).orderBy(F.asc_nulls_last(sort_col))
        numbered = numbered.withColumn(rank_col, F.dense_rank().over(window))

    cell_keys = [*block_keys, "line_no", "column_no"]
    lines = numbered.select(
        *block_keys, "block_month", "line_no", "line_label"
    ).distinct()
    columns = numbered.select(*block_keys, "column_no", "heading").distinct()
    grid = lines.join(columns, block_keys).join(
        numbered.select(*cell_keys, "cell"), cell_keys, "left"
    )
    return grid.select(*GRID_COLUMNS)


def to_page(grid: DataFrame) -> DataFrame:
    """Render one sheet's grid as ordered text rows: ``block``, ``label``, ``c1``, ``c2``, ...

    Each block starts with one header row per heading level.
    """
    n_columns, n_levels = grid.agg(F.max("column_no"), F.max(F.size("heading"))).first()
    n_columns, n_levels = n_columns or 0, n_levels or 1
    heading_texts = F.when(F.size("heading") > 0, F.col("heading")).otherwise(
        F.array(F.lit(TOTAL_LABEL))
    )
    position_cols = ["block_no", F.col("block_month").alias("block"), "column_no"]
    headings = grid.filter(F.col("line_no") == 1).select(
        *position_cols, F.posexplode(heading_texts)
    )
    entries = union_by_name(
        headings.withColumns({"row": F.col("pos") - n_levels, "text": F.col("col")}),
        grid.select(
            *position_cols,
            F.col("line_no").alias("row"),
            F.coalesce("line_label", F.lit(TOTAL_LABEL)).alias("label"),
            F.col("cell").cast("string").alias("text"),
        ),
    )
    text_by_column = F.map_from_entries(
        F.collect_list(F.struct("column_no", "text"))
    ).alias("texts")
    rows = entries.groupBy("block_no", "block", "row", "label").agg(text_by_column)
    column_exprs = (
        f"texts[{column_no}] AS c{column_no}" for column_no in range(1, n_columns + 1)
    )
    return rows.orderBy("block_no", "row").selectExpr("block", "label", *column_exprs)
