"""Test the generic operators against hand-computed values and brute-force implementations."""

import random
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import to_multiset, create_df, index_by_key, physical_plan, settings
from wardbook import Period
from wardbook.operators.components import connected_components
from wardbook.operators.crosstab import CrosstabSheets, crosstab, pivot_to_wide
from wardbook.operators.grids import fill_missing_days
from wardbook.operators.lookahead import collect_following_rows
from wardbook.operators.percentiles import histogram_percentiles
from wardbook.operators.ranking import (
    top_n_per_key,
    deduplicate_by_key,
    add_row_numbers,
)
from wardbook.operators.sampling import sample_per_group, sample_rows

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def facts(spark):
    rows = [
        ("Total", "x", JANUARY, 1),
        ("Total", None, FEBRUARY, 2),
        (None, "x", JANUARY, 4),
    ]
    return create_df(spark, "ward kind month:date n:int", rows)


def test_crosstab_excludes_null_keys_from_cells_and_totals(facts):
    df = crosstab(facts, ["ward"], ["n"])
    wide_df = pivot_to_wide(
        df, ["ward"], "n", {"2021-01": "jan", "2021-03": "mar", None: "all"}
    )
    assert set(to_multiset(wide_df)) == {("Total", 1, None, 3), (None, 1, None, 3)}


def test_each_sheet_excludes_only_rows_with_nulls_in_its_grouping_keys(facts):
    sheets = CrosstabSheets(
        ["first", "second"], {"wards": ["ward", None], "both": ["ward", "kind"]}
    )
    report_df = sheets.crosstab(facts, ["n"])
    assert (
        index_by_key(sheets.pick(report_df, "wards"), "first", "month")[None, None].n
        == 3
    )
    assert (
        index_by_key(sheets.pick(report_df, "both"), "second", "month")[None, None].n
        == 1
    )


def test_fill_missing_days_covers_period(spark):
    df = create_df(
        spark, "ward day:date n:int", [("a", date(2021, 1, 2), 5), ("b", JANUARY, None)]
    )
    filled_df = fill_missing_days(
        df, ["ward"], "day", Period(JANUARY, date(2021, 1, 3)), ["n"]
    )
    assert [row.n for row in filled_df.orderBy("ward", "day").collect()] == [
        0,
        5,
        0,
        0,
        0,
        0,
    ]


def test_deduplicate_by_key_groups_null_keys_and_reduces_before_shuffle(spark):
    df = create_df(
        spark, "key seq:int", [(None, 2), (None, 1), ("a", 4), ("a", 3), ("A", 5)]
    )
    deduplicated_df = deduplicate_by_key(df, ["key"], "seq")
    assert set(to_multiset(deduplicated_df)) == {(None, 1), ("a", 3), ("A", 5)}
    assert "1, Partial" in physical_plan(deduplicated_df)


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_add_row_numbers_across_range_partitions(spark, groups):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 5 + ["cold", None]), rank)
        for rank in rng.sample(range(999), 500)
    ]
    with settings(spark, NO_COALESCE_CONF):
        result = add_row_numbers(
            create_df(spark, "team rank:int", rows), [F.desc("rank")], "no", groups
        )

    counts, expected = Counter(), set()
    for team, rank in sorted(rows, key=lambda row: -row[1]):
        counts[team if groups else "all"] += 1
        expected.add((team, rank, counts[team if groups else "all"]))
    assert set(to_multiset(result)) == expected


def test_add_row_numbers_handles_empty_input(spark):
    assert (
        add_row_numbers(create_df(spark, "rank:int", []), ["rank"], "no").collect()
        == []
    )


def test_top_n_per_key_above_window_group_limit_threshold(spark):
    df = spark.range(3000).withColumn("team", F.col("id") % 2)
    top_n_df = top_n_per_key(df, ["team"], ["id"], 1200, "no")
    assert set(to_multiset(top_n_df)) == {
        (id_, id_ % 2, id_ // 2 + 1) for id_ in range(2400)
    }
    assert "Window" not in physical_plan(top_n_df)


@pytest.mark.parametrize("size", [0, 1, 100, 5000, 6000])
def test_sample_has_exact_size_and_is_independent_of_partitioning(spark, size):
    expected, actual = (
        to_multiset(sample_rows(spark.range(0, 5000, 1, n), size, "id", seed=1))
        for n in (1, 7)
    )
    assert expected == actual
    assert len(expected) == expected.total() == min(size, 5000)


def test_sample_selects_lowest_hashes_when_initial_range_has_too_few_rows(spark):
    df = spark.range(1000)
    min_hash_exprs = [
        F.min(F.struct(F.xxhash64(F.lit(seed), "id"), "id")) for seed in range(60)
    ]
    (largest_min_hash, expected_id), seed = max(
        zip(df.agg(*min_hash_exprs).first(), range(60))
    )
    assert largest_min_hash > -(2**63) + 2**64 * 3 // 1000
    assert sample_rows(df, 1, "id", seed).first().id == expected_id


def test_sample_per_group_is_uniform_and_depends_on_seed(spark):
    df = spark.range(10_000).withColumn("team", F.floor(F.col("id") / 10))
    sample_df, other_df = (
        sample_per_group(df, ["team"], 3, "id", seed, "no") for seed in (1, 2)
    )
    counts_by_position = Counter(row.id % 10 for row in sample_df.collect())
    assert counts_by_position.total() == 3000
    assert all(240 < count < 360 for count in counts_by_position.values())
    assert to_multiset(sample_df) != to_multiset(other_df)


@pytest.mark.parametrize(
    "gaps", [range(2, 120), range(1, 31), range(0, 1), range(-3, 2)]
)
def test_collect_following_rows_matches_nested_loop(spark, gaps):
    rng = random.Random(2)

    def make_random_rows(count):
        days = [date(1969, 9, 1) + timedelta(offset) for offset in range(400)] + [
            None
        ] * 9
        return [
            (rng.choice(["hot"] * 4 + ["a", "b", None]), rng.choice(days))
            for _ in range(count)
        ]

    events = make_random_rows(300)
    candidates = make_random_rows(300)
    dfs = create_df(spark, "key day:date", events), create_df(
        spark, "key then:date", candidates
    )
    result = collect_following_rows(
        dfs[0], "day", dfs[1], "then", "key", gaps
    ).collect()

    def find_dates_in_range(key, day):
        dates = {
            dt
            for other_key, dt in candidates
            if key and day and dt and other_key == key
        }
        return frozenset(dt for dt in dates if (dt - day).days in gaps)

    actual = Counter(
        (key, day, frozenset(row.then for row in rows)) for key, day, rows in result
    )
    assert actual == Counter(
        (key, day, find_dates_in_range(key, day)) for key, day in events
    )


def test_histogram_percentiles_do_not_interpolate(spark):
    counts = [("a", 10, 1), ("a", 20, 1), (None, 1, 95), (None, 7, 5)]
    histogram_df = create_df(spark, "unit wait:int n:int", counts)
    result = histogram_percentiles(histogram_df, ["unit"], "wait", "n", [50, 95, 96])
    assert set(to_multiset(result)) == {
        ("a", 2, 20, 10, 20, 20),
        (None, 100, 7, 1, 1, 7),
    }


@pytest.fixture(params=["one chunk", "an edge per chunk"])
def chunking(request, spark, monkeypatch):
    """Use one chunk, or one edge per chunk, as a huge graph may separate all adjacent edges."""
    if request.param == "one chunk":
        yield
    else:
        monkeypatch.setattr("wardbook.operators.components.BATCHES_PER_CHUNK", 1)
        with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
            yield


def test_connected_components_of_random_graph_match_brute_force(spark, chunking):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    groups = []
    for edge in filter(lambda edge: edge[0] != edge[1], edges):
        linked = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in linked] + [
            set(edge).union(*linked)
        ]

    result = connected_components(
        create_df(spark, "one:int other:int", edges), "one", "other"
    )
    members = (
        result.groupBy("component").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(map(sorted, groups))


def test_connected_components_of_long_chain_star_and_cycle(spark, chunking):
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, node) for node in range(1001, 1300)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2000, 2001)]
    edges_df = create_df(
        spark, "one:int other:int", [*chain, *star, *cycle, (3000, 3000), (3001, None)]
    )

    members = {}
    for node, component in connected_components(edges_df, "one", "other").collect():
        members.setdefault(component, []).append(node)
    expected = [range(501), range(1000, 1300), range(2000, 2003)]
    assert sorted(map(sorted, members.values())) == [list(nodes) for nodes in expected]
    assert all(component in nodes for component, nodes in members.items())
