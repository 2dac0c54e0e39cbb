"""Gap filling for reports that must include rows with no activity.

These operators take aggregated cells, never raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.clock import month_start
from wardbook.operators.crosstab import MONTH, create_placeholder_row, union_by_name
from wardbook.period import Period


def build_month_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one row per month, without measures, to union with facts that may have gaps."""
    start = month_start(F.lit(period.start))
    end = F.lit(period.last_day)
    months = F.sequence(start, end, F.expr("interval 1 month"))
    return create_placeholder_row(spark).select(F.explode(months).alias(MONTH))


def fill_missing_months(
    cells: DataFrame, period: Period, measures: Sequence[str]
) -> DataFrame:
    """Add cells with null measures so aggregation yields every month of the period for each key."""
    is_source_month = F.col(MONTH) == F.col("_month")
    masked_measures = {
        measure: F.when(is_source_month, F.col(measure)) for measure in measures
    }
    return (
        cells.withColumn("_month", F.explode(F.lit(period.months)))
        .withColumns({**masked_measures, MONTH: F.col("_month")})
        .drop("_month")
    )


def fill_missing_days(
    cells: DataFrame,
    keys: Sequence[str],
    date_col: str,
    period: Period,
    measures: Sequence[str],
) -> DataFrame:
    """Return a row per key for every day of the period, filling missing measures with 0.

    ``cells`` has at most one row per key and day, so window partitions are bounded by the number of
    days in the period. Each row fills the gap after it, and the first also fills the leading gap.
    """
    window = Window.partitionBy(*keys).orderBy(date_col)
    is_first = F.row_number().over(window) == 1
    fill_bounds = {
        "_from": F.when(is_first, F.lit(period.start)).otherwise(F.col(date_col)),
        "_to": F.coalesce(
            F.date_sub(F.lead(date_col).over(window), 1), F.lit(period.last_day)
        ),
    }
    is_source_day = F.col(date_col) == F.col("_day")
    filled = [
        F.zeroifnull(F.when(is_source_day, F.col(name))).alias(name)
        for name in measures
    ]
    return (
        cells.withColumns(fill_bounds)
        .withColumn("_day", F.explode(F.sequence("_from", "_to")))
        .select(*keys, F.col("_day").alias(date_col), *filled)
    )


def align_to_form_lines(
    cells: DataFrame,
    line_col: str,
    form_lines: DataFrame,
    key: Column,
    headings: Sequence[str],
    measure: str,
) -> DataFrame:
    """Aggregate cells onto a form's fixed lines, for each observed heading and a total heading.

    ``form_lines`` holds each line's name and the ``key`` value it matches. The cross join is needed
    because a form shows every line under every heading. Lines with no matching cells get null.
    Unmatched cells are not counted, but their heading still appears.
    """
    heading_and_total = F.explode(F.array(F.struct(*headings), F.lit(None)))
    entries = cells.select(
        key.alias("_key"), measure, heading_and_total.alias("_heading")
    )
    matched_measure = F.when(F.col("_key") == F.col("_counts"), F.col(measure))
    return (
        union_by_name(entries, create_placeholder_row(cells.sparkSession))
        .select("_heading.*", "_key", measure)
        .crossJoin(form_lines.toDF(line_col, "_counts"))
        .groupBy(line_col, *headings)
        .agg(F.sum(matched_measure).alias(measure))
    )
