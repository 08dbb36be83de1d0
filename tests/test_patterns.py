"""Check top-k itemsets, pattern summaries, sequential patterns and high-utility itemsets against brute force."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product

import pytest

from basketry.operators import sequences, utility
from basketry.operators.patterns import summarize_patterns, top_k_itemsets
from basketry.plans import lanes
from basketry.plans.sizing import create_local_df
from basketry.queries.itemsets import pattern_summary
from basketry.queries.sql_parts import BASKETS, build_query
from tests.agreement import fetch_sql_rows
from tests.plain import (
    make_items_df,
    random_baskets,
    collect_sorted_rows,
    count_subsets,
)


@pytest.mark.parametrize("k", [1, 60, 5000])
def test_top_k_itemsets(spark, k):
    baskets = random_baskets(4, 150, 30, 7)
    ranked = sorted(
        (-freq, len(items), items)
        for items, freq in count_subsets(baskets).items()
        if len(items) > 1
    )
    expected = [
        (position, items, -freq) for position, (freq, _, items) in enumerate(ranked[:k])
    ]
    assert (
        collect_sorted_rows(top_k_itemsets(make_items_df(spark, baskets), k))
        == expected
    )


def test_top_k_itemsets_of_identical_long_baskets_break_ties_by_size_then_items(spark):
    top_df = top_k_itemsets(make_items_df(spark, [list(range(40))] * 9), 800)
    smallest_subsets = [*combinations(range(40), 2), *combinations(range(40), 3)][:800]
    assert collect_sorted_rows(top_df) == [
        (position, items, 9) for position, items in enumerate(smallest_subsets)
    ]


def test_summary_finds_known_patterns_without_redundant_variants(spark):
    baskets = (
        [[1, 2, 3, 4]] * 30
        + [[1, 2, 3, 4, 7, 8]] * 10
        + [[7, 8]] * 20
        + [[1, 2]] * 15
        + [[5], []]
    )
    summary_df = summarize_patterns(make_items_df(spark, baskets), 10, 0.1)
    assert collect_sorted_rows(
        summary_df, "position", "items", "freq", "used", "saved"
    ) == [
        (0, (1, 2, 3, 4), 40, 40, 120),
        (1, (7, 8), 30, 30, 30),
        (2, (1, 2), 55, 15, 15),
    ]


def test_sequential_patterns(spark, monkeypatch):
    monkeypatch.setattr(sequences, "_EVENTS_PER_LANE", 40)
    monkeypatch.setattr(lanes, "PATTERNS_PER_SHARD", 30)
    rng = random.Random(5)
    users = [0] * 15 + [*range(30)]
    events = [
        (rng.choice(users), rng.randrange(7), min(rng.sample(range(9), 2)))
        for _ in range(400)
    ]
    purchases_by_user = defaultdict(lambda: defaultdict(set))
    for user, day, item in events:
        purchases_by_user[user][day].add(item)
    support_counts = Counter()
    for items_by_day in purchases_by_user.values():
        day_sequences = (
            days
            for length in (2, 3, 4)
            for days in combinations(sorted(items_by_day), length)
        )
        support_counts.update(
            {
                pattern
                for days in day_sequences
                for pattern in product(*(items_by_day[day] for day in days))
            }
        )

    patterns_df = sequences.sequential_patterns(
        create_local_df(spark, events, "user_key int, day int, item int"), 0.15
    )
    expected = sorted(
        (pattern, count)
        for pattern, count in support_counts.items()
        if count >= 0.15 * len(purchases_by_user)
    )
    assert any(len(pattern) == 4 for pattern, _ in expected)
    assert collect_sorted_rows(patterns_df) == expected


@pytest.mark.parametrize("max_size", [3, 4])
def test_high_value_itemsets(spark, monkeypatch, max_size):
    monkeypatch.setattr(utility, "_ENTRIES_PER_LANE", 50)
    rng = random.Random(6)
    sales = [
        (
            rng.choice([0] * 20 + [*range(40)]),
            rng.randrange(25),
            rng.choice([1, 2, 5, 90]),
        )
        for _ in range(200)
    ]
    receipts = defaultdict(Counter)
    values = Counter()
    counts = Counter()
    for receipt, item, value in sales:
        receipts[receipt][item] += value
    for item_values in receipts.values():
        for items in count_subsets([item_values], max_size):
            values[items] += sum(item_values[item] for item in items)
            counts[items] += 1

    min_value = Fraction(1, 8) * sum(value for *_, value in sales)
    sales_df = create_local_df(
        spark, sales, "receipt_id bigint, item bigint, value bigint"
    )
    expected = sorted(
        (items, counts[items], value)
        for items, value in values.items()
        if value >= min_value
    )
    assert any(
        values[items[:-1]] < min_value
        for items, *_ in expected
        if len(items) == max_size
    )
    assert (
        collect_sorted_rows(
            utility.high_value_itemsets(sales_df, Fraction(1, 8), max_size)
        )
        == expected
    )


def test_warehouse_summary_covers_each_basket_item_at_most_once(spark, small_warehouse):
    baskets = [
        set(items)
        for (items,) in fetch_sql_rows(
            small_warehouse, build_query(BASKETS, "SELECT items FROM baskets")
        )
    ]
    uncovered, summary = baskets, collect_sorted_rows(
        pattern_summary(spark, small_warehouse)
    )
    assert [position for position, *_ in summary] == list(range(15))
    for _, items_text, size, freq, used, saved in summary:
        items = set(map(int, items_text.split()))
        assert (freq, used) == tuple(
            sum(items <= basket for basket in table) for table in (baskets, uncovered)
        )
        assert saved == used * (size - 1) > 0
        uncovered = [
            basket - items if items <= basket else basket for basket in uncovered
        ]
