"""Long-format crosstabs: one row per cell, with null in the rolled-up dimensions of total rows.

Measures are additive columns. A fact row holds 1 in the measure it counts towards, so reports
accept both raw and pre-aggregated facts, and a union of two fact types aligns their totals without
a join.

Before aggregation, ``month`` holds the first day of the month, because grouping dates is much
faster than formatting them. It is formatted as ``yyyy-MM`` once rows are aggregated into cells.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from wardbook.functions.clock import month_label
from wardbook.functions.text import all_not_null

MONTH = "month"


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_exprs(measures: Sequence[str]) -> list[Column]:
    return [F.sum(measure).alias(measure) for measure in measures]


def sum_by(facts: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(*sum_exprs(measures))


def aggregate_cells(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures by ``keys``. This is the only crosstab step that processes every fact row."""
    return _format_month_column(sum_by(facts, keys, measures))


def aggregate_non_null_cells(
    facts: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Like ``aggregate_cells``, but exclude facts with a null key, as null is reserved for totals."""
    # A plain key filter would be pushed below the aggregation and evaluate each label twice.
    has_all_keys = F.bool_and(all_not_null(keys)).alias("_complete")
    cells = facts.groupBy(*keys).agg(*sum_exprs(measures), has_all_keys)
    return _format_month_column(cells.filter("_complete").drop("_complete"))


def _format_month_column(cells: DataFrame) -> DataFrame:
    return (
        cells.withColumn(MONTH, month_label(MONTH)) if MONTH in cells.columns else cells
    )


def group_by_levels(
    cells: DataFrame, levels: Sequence[Sequence[str]], keys: Sequence[str]
) -> GroupedData:
    """Group by each of ``levels``, setting the ``keys`` outside that level to null.

    Native grouping sets are equivalent, but Spark then loses track of a small summary being in a
    single partition. Every report on it would shuffle once to aggregate and again to sort.
    """

    def build_key_expr(key: str) -> str:
        level_ids = ",".join(
            str(index) for index, level in enumerate(levels) if key in level
        )
        return f"CASE WHEN _level IN ({level_ids}) THEN `{key}` END AS `{key}`"

    exploded = cells.selectExpr(
        "*", f"explode(sequence(0, {len(levels) - 1})) AS _level"
    )
    return exploded.groupBy(*(F.expr(build_key_expr(key)) for key in keys))


def group_with_margins(
    cells: DataFrame,
    row_keys: Sequence[str],
    column_keys: Sequence[str],
    within: Sequence[str] = (),
) -> GroupedData:
    """Group at cell, row, column and grand-total level, separately for each ``within`` group."""
    levels = [[*row_keys, *column_keys], row_keys, column_keys, []]
    return group_by_levels(
        cells,
        [[*within, *level] for level in levels],
        [*within, *row_keys, *column_keys],
    )


def crosstab(
    facts: DataFrame,
    row_keys: Sequence[str],
    measures: Sequence[str],
    column_keys: Sequence[str] = (MONTH,),
    within: Sequence[str] = (),
) -> DataFrame:
    """Sum measures for each observed key combination, with row, column and grand totals.

    Facts with a null key are excluded, even from totals. Totals are computed per ``within`` group.
    """
    cells = aggregate_non_null_cells(
        facts, [*within, *row_keys, *column_keys], measures
    )
    return group_with_margins(cells, row_keys, column_keys, within).agg(
        *sum_exprs(measures)
    )


@dataclass(frozen=True)
class CrosstabSheets:
    """Multiple monthly crosstabs computed in one pass over the same facts, keyed by ``sheet``.

    ``sources`` lists each sheet's source column for each of ``labels``, or None for an unused
    label. A sheet excludes facts with a null in any of its source columns.
    """

    labels: Sequence[str]
    sources: Mapping[str, Sequence[str | None]]

    def crosstab(self, facts: DataFrame, measures: Sequence[str]) -> DataFrame:
        return self.totals(self.partial_sums(facts, measures), measures)

    def partial_sums(self, facts: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Aggregate by the source columns of all sheets, then explode the sums per sheet."""
        source_cols = dict.fromkeys(
            name for names in self.sources.values() for name in names if name
        )
        cells = aggregate_cells(facts, [*source_cols, MONTH], measures)
        sheet_rows = F.array(*(self._line(sheet) for sheet in self.sources))
        return cells.select(F.inline(sheet_rows), MONTH, *measures).dropna(
            subset=["sheet", MONTH]
        )

    def totals(self, partial_sums: DataFrame, measures: Sequence[str]) -> DataFrame:
        return group_with_margins(
            partial_sums, self.labels, [MONTH], within=["sheet"]
        ).agg(*sum_exprs(measures))

    def pick(self, report: DataFrame, sheet: str) -> DataFrame:
        """Select one sheet from a computed report and drop its unused label columns."""
        unused = [
            label for label, name in zip(self.labels, self.sources[sheet]) if not name
        ]
        return report.filter(F.col("sheet") == sheet).drop("sheet", *unused)

    def _line(self, sheet: str) -> Column:
        source_cols = self.sources[sheet]
        has_all_keys = all_not_null(name for name in source_cols if name)
        label_exprs = [
            (F.col(name) if name else F.lit(None).cast("string")).alias(label)
            for label, name in zip(self.labels, source_cols, strict=True)
        ]
        return F.when(has_all_keys, F.struct(F.lit(sheet).alias("sheet"), *label_exprs))


def create_placeholder_row(spark: SparkSession) -> DataFrame:
    """Return one row with no columns. Union it with cells to get a total row on empty input."""
    return spark.range(1, numPartitions=1).select()


def with_grand_total(cells: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Sum measures per key and overall. The total row is always present; null sums become 0."""
    exploded = cells.withColumn(key, F.explode(F.array(key, F.lit(None))))
    return sum_by(
        union_by_name(exploded, create_placeholder_row(cells.sparkSession)),
        [key],
        measures,
    ).fillna(0, measures)


def total_over(measure: str, rollup_col: str, partition_col: str) -> Column:
    """Look up a computed crosstab's total over ``rollup_col`` for each row's ``partition_col``."""
    return F.max(F.when(F.isnull(rollup_col), F.col(measure))).over(
        Window.partitionBy(partition_col)
    )


def pivot_to_wide(
    report: DataFrame,
    row_keys: Sequence[str],
    measure: str,
    headings: Mapping[object, str],
    column_keys: Sequence[str] = (MONTH,),
) -> DataFrame:
    """Pivot a crosstab to wide format. ``headings`` maps each value of ``column_keys`` (a tuple
    for multiple keys) to an output column name. None denotes a total."""

    def build_cell_expr(key: object) -> Column:
        values = zip(column_keys, key if isinstance(key, tuple) else [key], strict=True)
        matches = reduce(
            operator.and_, (F.col(name).eqNullSafe(value) for name, value in values)
        )
        return F.max(F.when(matches, F.col(measure)))

    pivot_exprs = [build_cell_expr(key).alias(name) for key, name in headings.items()]
    return report.groupBy(*row_keys).agg(*pivot_exprs)


def totals_last_order(labels: Sequence[str]) -> list[Column]:
    """Return ascending sort expressions that place each total after its detail rows."""
    return [F.asc_nulls_last(label) for label in labels]
