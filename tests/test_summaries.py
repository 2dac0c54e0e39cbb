"""Tests that aggregations sharing a single scan match the same aggregations run separately."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, written_plans
from wardbook.operators.crosstab import group_by_levels, sum_by
from wardbook.operators.ranking import add_summary_row_numbers
from wardbook.operators.summaries import SumSpec, write_summaries


@pytest.fixture
def facts(spark):
    return spark.range(500).selectExpr(
        "nullif(id % 4, 0) AS ward",
        "id % 3 AS class",
        "1 AS days",
        "nullif(id % 5, 0) AS beds",
        "if(id % 2 = 0, named_struct('ward', id % 7, 'days', 2), null) AS own",
    )


def test_different_aggregations_share_one_scan_and_one_shuffle(spark, facts, tmp_path):
    specs = {
        "by_ward": SumSpec(["ward"], ["days", "beds"]),
        "some": SumSpec(["class", "ward"], ["days"], F.col("beds") > 2),
        "nested": SumSpec(["own.ward"], ["own.days"], F.isnotnull("own")),
        "overall": SumSpec([], ["beds"]),
        "nothing": SumSpec(["class"], ["days"], F.lit(False)),
    }
    with written_plans(spark) as plans:
        summaries = write_summaries(facts, specs, str(tmp_path))
    (plan,) = plans.values()
    assert (plan.count("Range ("), plan.count("Exchange")) == (1, 1)
    for name, spec in specs.items():
        filtered_df = facts if spec.where is None else facts.filter(spec.where)
        labels = spec.columns[: len(spec.labels)]
        measures = spec.columns[len(spec.labels) :]
        expected = sum_by(
            filtered_df.select(*spec.labels, *spec.measures), labels, measures
        )
        assert (summaries[name].dtypes, to_multiset(summaries[name])) == (
            expected.dtypes,
            to_multiset(expected),
        )


def test_group_by_levels_matches_grouping_sets(facts):
    df = facts.dropna(subset="ward")
    keys = ["ward", "class"]
    levels = [keys, ["class"], []]
    expected = df.groupingSets(levels, *keys).agg(F.sum("beds"))
    assert to_multiset(
        group_by_levels(df, levels, keys).agg(F.sum("beds"))
    ) == to_multiset(expected)


@pytest.mark.parametrize("one_partition_bytes", [0, 1 << 20])
def test_summary_row_numbers_are_independent_of_size_threshold(
    spark, monkeypatch, one_partition_bytes
):
    monkeypatch.setattr("wardbook.workspace.ONE_PARTITION_BYTES", one_partition_bytes)
    df = spark.range(50).repartition(4)
    numbered_df = add_summary_row_numbers(df, df, [F.desc("id")], "position")
    assert set(to_multiset(numbered_df)) == {
        (row_id, 50 - row_id) for row_id in range(50)
    }
