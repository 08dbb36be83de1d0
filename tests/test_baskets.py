"""Tests for item dictionaries and basket pruning, search and profiling."""

import random
from collections import Counter

import pytest

from basketry.operators.baskets import (
    count_search_hits,
    deduplicate_baskets,
    search_baskets,
    to_baskets,
)
from basketry.operators.coverage import greedy_item_coverage
from basketry.operators.items import (
    frequent_items,
    filter_basket_items,
    prune_baskets,
    rank_items,
)
from basketry.operators.profile import length_histogram, profile_baskets
from basketry.plans.sizing import create_local_df
from tests.golden import BASKETS
from tests.plain import make_items_df, random_baskets, collect_sorted_rows


def test_items_are_ranked_by_frequency(spark):
    ranked_df = rank_items(frequent_items(make_items_df(spark, BASKETS), 0.3))
    assert collect_sorted_rows(ranked_df, "item_rank", "item", "freq") == [
        (0, 1, 8),
        (1, 10, 7),
        (2, 9, 6),
        (3, 2, 5),
    ]


def test_min_count_is_computed_in_double_precision(spark):
    baskets_df = make_items_df(spark, [[1, 2]] * 7 + [[2]] + [[]] * 92)
    assert collect_sorted_rows(
        frequent_items(baskets_df, 0.07), "item", "min_count"
    ) == [(2, 8)]


def test_support_counts_empty_baskets_and_ignores_null_baskets(spark):
    assert frequent_items(make_items_df(spark, [[1], [], [], []]), 0.5).isEmpty()
    assert collect_sorted_rows(
        frequent_items(make_items_df(spark, [[1], None, None, None]), 0.5), "item"
    ) == [(1,)]


@pytest.mark.usefixtures("either_plan")
def test_pruning_sorts_by_frequency_and_keeps_empty_baskets(spark):
    dictionary_df = create_local_df(
        spark, [(1, 8), (10, 7), (9, 7), (2, 5)], "item bigint, freq bigint"
    )
    baskets_df = make_items_df(spark, [[2, 10, 9, 1], [9, 77], [77], [], None])
    assert collect_sorted_rows(prune_baskets(baskets_df, dictionary_df)) == [
        (0, (1, 9, 10, 2)),
        (1, (9,)),
        (2, ()),
        (3, ()),
        (4, None),
    ]
    filtered = [
        items and set(items)
        for _, items in collect_sorted_rows(
            filter_basket_items(baskets_df, dictionary_df)
        )
    ]
    assert filtered == [{1, 2, 9, 10}, {9}, (), (), None]


def test_rows_are_grouped_into_baskets(spark):
    df = create_local_df(
        spark,
        [(1, "b"), (1, "a"), (1, "b"), (1, None), (2, None)],
        "owner int, thing string",
    )
    assert collect_sorted_rows(to_baskets(df, ["owner"], "thing")) == [(1, ("a", "b"))]


def test_deduplication_ignores_item_order(spark):
    weights = dict(
        collect_sorted_rows(
            deduplicate_baskets(make_items_df(spark, [*BASKETS, [10, 1]]))
        )
    )
    assert (len(weights), weights[1, 2, 9, 10], weights[1, 10]) == (6, 3, 4)


def test_search_baskets(spark):
    assert collect_sorted_rows(
        search_baskets(make_items_df(spark, BASKETS), [1, 10], [2]), "basket_id"
    ) == [(6,), (7,), (8,)]


@pytest.mark.usefixtures("either_plan")
def test_search_hit_counts_match_brute_force(spark):
    baskets = random_baskets(1, 200, 12, 8)
    rng = random.Random(2)
    searches = [
        (
            search_id,
            rng.sample(range(12), search_id % 3),
            rng.sample(range(12), search_id % 7),
        )
        for search_id in range(40)
    ]
    result_df = count_search_hits(
        make_items_df(spark, baskets),
        create_local_df(
            spark,
            searches,
            "search_id bigint, all_of array<bigint>, none_of array<bigint>",
        ),
    )
    expected_hits = [
        sum(
            item_set.issuperset(all_of) and item_set.isdisjoint(none_of)
            for item_set in map(set, baskets)
        )
        for _, all_of, none_of in searches
    ]
    assert collect_sorted_rows(result_df) == [
        (search_id, count, count / len(baskets))
        for search_id, count in enumerate(expected_hits)
    ]


def test_histogram_upper_bounds_are_inclusive(spark):
    baskets_df = make_items_df(spark, [[0] * length for length in (10, 11, 1195, 1196)])
    assert [row.n_lines for row in length_histogram(baskets_df).collect()] == [
        1,
        1,
        0,
        0,
        0,
        1,
        1,
    ]
    custom_histogram_df = length_histogram(make_items_df(spark, BASKETS), [1, 2, 3])
    assert collect_sorted_rows(custom_histogram_df) == [
        (0, 1, 0, 10),
        (1, 2, 6, 10),
        (2, 3, 1, 10),
        (3, None, 3, 10),
    ]
    with pytest.raises(ValueError, match="must rise"):
        length_histogram(baskets_df, [5, 5])


def test_profile_baskets(spark):
    assert collect_sorted_rows(profile_baskets(make_items_df(spark, BASKETS))) == [
        (10, 0, 5, 2, 4, 2.7)
    ]
    assert collect_sorted_rows(
        profile_baskets(make_items_df(spark, [[1, 1, 2], [], None]))
    ) == [(3, 1, 2, 0, 2, 1.0)]
    assert collect_sorted_rows(profile_baskets(make_items_df(spark, [None]))) == [
        (1, 1, 0, None, None, None)
    ]


def test_greedy_coverage_matches_brute_force_and_stops_when_no_items_remain(spark):
    baskets = uncovered = random_baskets(3, 120, 9, 4)
    expected = []
    while counts := Counter(item for basket in uncovered for item in basket):
        best_item = min(counts, key=lambda item: (-counts[item], item))
        uncovered = [basket for basket in uncovered if best_item not in basket]
        expected.append(
            (len(expected), best_item, counts[best_item], len(baskets) - len(uncovered))
        )
    assert (
        collect_sorted_rows(
            greedy_item_coverage(make_items_df(spark, baskets), 20).drop("share")
        )
        == expected
    )
