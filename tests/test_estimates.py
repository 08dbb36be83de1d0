"""Tests that approximate results stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, concat_ws, lit, when

from basketry.operators.estimates import (
    approximate_itemsets,
    approximate_pairs,
    sample_baskets,
)
from basketry.queries import baskets, items, itemsets, itemsets_sql
from basketry.queries.sql_parts import BASKETS, LINKS, PURCHASES, build_query
from tests.agreement import fetch_sql_rows
from tests.plain import collect_sorted_rows

NUM_LINES = 240_000


@pytest.fixture
def many_lines(spark):
    """Generate lines where every d-th line in the first half contains item d, and the second half is null."""
    item_cols = (
        when(col("id") % divisor == 0, lit(str(divisor))) for divisor in (1, 2, 3, 50)
    )
    return spark.range(NUM_LINES).select(
        when(col("id") < NUM_LINES / 2, concat_ws(" ", *item_cols)).alias("line")
    )


def test_sample_grows_until_it_has_enough_valid_lines(many_lines):
    sample_df, fraction = sample_baskets(many_lines, 5_000)
    assert 5_000 <= sample_df.count() < 6_500
    assert fraction < 0.06


def test_sampled_itemset_support_is_within_error_bounds(many_lines):
    expected_support = {(1,): 1, (2,): 1 / 2, (3,): 1 / 3, (1, 2): 1 / 2, (1, 3): 1 / 3}
    assert dict(
        collect_sorted_rows(approximate_itemsets(many_lines, 0.25, error=0.05))
    ) == pytest.approx(expected_support, abs=0.05)


def test_sampled_pair_support_is_within_error_bounds(many_lines):
    estimates = {
        (a, b): count / (NUM_LINES / 2)
        for a, b, count in approximate_pairs(many_lines, 0.15, error=0.05).collect()
    }
    assert estimates == pytest.approx(
        {(1, 2): 1 / 2, (1, 3): 1 / 3, (2, 3): 1 / 6}, abs=0.05
    )


def test_approx_frequent_itemsets(spark, small_warehouse):
    ((total,),) = fetch_sql_rows(
        small_warehouse, build_query(BASKETS, "SELECT count(*) FROM baskets")
    )
    exact = {
        itemset: freq / total
        for itemset, _, freq in fetch_sql_rows(
            small_warehouse, itemsets_sql.FREQUENT_ITEMSETS
        )
    }
    estimates_df = itemsets.approx_frequent_itemsets(spark, small_warehouse)
    assert dict(collect_sorted_rows(estimates_df, "items", "support")) == pytest.approx(
        exact, abs=0.01
    )


def test_approx_heavy_pairs(spark, medium_warehouse):
    ((total,),) = fetch_sql_rows(
        medium_warehouse, build_query(BASKETS, "SELECT count(*) FROM baskets")
    )
    links = fetch_sql_rows(
        medium_warehouse,
        build_query(BASKETS, LINKS, "FROM links WHERE item < neighbour"),
    )
    exact = {(a, b): pair_count for a, b, pair_count, _ in links}
    estimates = {
        (a, b): estimate
        for a, b, estimate in items.approx_heavy_pairs(
            spark, medium_warehouse
        ).collect()
    }
    assert {pair for pair in exact if exact[pair] >= 0.01 * total} <= set(estimates)
    assert all(
        exact[pair] >= 0.008 * total
        and abs(estimates[pair] - exact[pair]) <= 0.002 * total
        for pair in estimates
    )


def test_approx_basket_profile_per_store(spark, medium_warehouse):
    query = "SELECT store_id, list_unique(flatten(list(items))), list_sort(list(len(items))) FROM baskets GROUP BY 1"
    exact = {
        store: stats
        for store, *stats in fetch_sql_rows(
            medium_warehouse, build_query(BASKETS, query)
        )
    }
    profiles = baskets.approx_basket_profile(spark, medium_warehouse).collect()
    assert {row.store_id for row in profiles} == set(exact) >= {None}
    for row in profiles:
        distinct_count, lengths = exact[row.store_id]
        assert row.baskets == len(lengths)
        assert abs(row.distinct_items - distinct_count) <= max(0.05 * distinct_count, 2)
        for quantile, estimate in ((0.5, row.median_length), (0.99, row.p99_length)):
            min_rank = math.floor((quantile - 0.005) * len(lengths))
            max_rank = math.ceil((quantile + 0.005) * len(lengths))
            assert estimate in lengths[max(min_rank - 1, 0) : max_rank]


def test_approx_item_reach(spark, medium_warehouse):
    query = """
        SELECT item, coalesce(week, 'all'), count(*), count(DISTINCT user_key)
        FROM (SELECT *, strftime(date_trunc('week', event_at), '%Y-%m-%d') AS week FROM user_purchases)
        GROUP BY GROUPING SETS ((item, week), (item))"""
    exact = sorted(fetch_sql_rows(medium_warehouse, build_query(PURCHASES, query)))
    estimates = collect_sorted_rows(items.approx_item_reach(spark, medium_warehouse))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        actual[3] >= 1 and abs(actual[3] - expected[3]) <= max(0.05 * expected[3], 1)
        for actual, expected in zip(estimates, exact)
    )
