"""Tests for frequent itemset mining against a brute-force reference and Spark ML's FP-growth."""

from unittest.mock import Mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.ml.fpm import FPGrowth
from pyspark.sql.functions import sort_array

from basketry.operators import mining
from basketry.operators.items import frequent_items
from basketry.operators.itemsets import closed_itemsets, maximal_itemsets
from basketry.operators.mining import SearchSpace, frequent_itemsets
from basketry.plans import lanes
from basketry.plans.sizing import create_local_df
from tests.plain import (
    make_items_df,
    frequent_sets,
    random_baskets,
    collect_sorted_rows,
)

BASKETS = random_baskets(seed=0, count=400, items=14, longest=12)


def assert_itemsets_equal(itemsets_df, expected):
    assert collect_sorted_rows(itemsets_df, "items", "freq") == sorted(expected.items())


@settings(max_examples=6, deadline=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(-3, 4), unique=True), max_size=70),
    st.sampled_from([0, 0.07, 0.3, 1]),
)
def test_frequent_itemsets_match_brute_force(spark, baskets, support):
    assert_itemsets_equal(
        frequent_itemsets(make_items_df(spark, baskets), support),
        frequent_sets(baskets, support),
    )


def test_frequent_itemsets_match_spark_ml_fpgrowth(spark):
    baskets_df = make_items_df(spark, BASKETS)
    expected_df = (
        FPGrowth(minSupport=0.03)
        .fit(baskets_df)
        .freqItemsets.withColumn("items", sort_array("items"))
    )
    assert_itemsets_equal(
        frequent_itemsets(baskets_df, 0.03), dict(collect_sorted_rows(expected_df))
    )


@pytest.mark.usefixtures("either_plan")
def test_results_are_independent_of_partitioning_sharding_and_batch_size(
    spark, configure, monkeypatch
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    monkeypatch.setattr(lanes, "PATTERNS_PER_SHARD", 80)
    itemsets_df = frequent_itemsets(
        make_items_df(spark, sorted(BASKETS)), 0.03, num_partitions=70
    )
    assert_itemsets_equal(itemsets_df, frequent_sets(BASKETS, 0.03))


@pytest.mark.parametrize("guesses", [1, 25])
def test_small_candidate_budget_still_finds_all_itemsets(spark, guesses):
    baskets_df = make_items_df(spark, BASKETS)
    space = SearchSpace(frequent_items(baskets_df, 0.05), num_partitions=3)
    assert_itemsets_equal(
        space.frequent_sets(space.pack(baskets_df), guesses=guesses),
        frequent_sets(BASKETS, 0.05),
    )


@pytest.mark.parametrize("max_size", [None, 4])
def test_exhausted_candidate_search_reruns_instead_of_one_pass_per_size(
    spark, monkeypatch, max_size
):
    monkeypatch.setattr(mining, "_OPEN_SETS_PER_SCOUT", 1)
    groups = {"long": [list(range(8))] * 20, "short": [[1, 2, 3]] * 9}
    rows = [(store, basket) for store, baskets in groups.items() for basket in baskets]
    baskets_df = create_local_df(spark, rows, "store string, items array<bigint>")
    space = SearchSpace(
        frequent_items(baskets_df, 0.5, by=["store"]), "store", num_partitions=2
    )
    monkeypatch.setattr(space, "extend", Mock(wraps=space.extend))
    itemsets_df = space.frequent_sets(space.pack(baskets_df), max_size, guesses=40)
    assert collect_sorted_rows(itemsets_df, "store", "items", "freq") == sorted(
        (store, *entry)
        for store, store_baskets in groups.items()
        for entry in frequent_sets(store_baskets, 0.5, 1, max_size or 8).items()
    )
    assert space.extend.call_count <= 3


def test_partition_of_identical_long_baskets_avoids_combinatorial_explosion(spark):
    singletons = [[item] for item in range(40) for _ in range(10)]
    baskets_df = (
        make_items_df(spark, [list(range(40))] * 12)
        .coalesce(1)
        .union(make_items_df(spark, singletons).coalesce(1))
    )
    itemsets_df = frequent_itemsets(baskets_df, 0, min_count=20, num_partitions=2)
    assert_itemsets_equal(itemsets_df, {(item,): 22 for item in range(40)})


@pytest.mark.parametrize("max_size", [1, 2])
def test_max_size_limits_itemset_size(spark, max_size):
    itemsets_df = frequent_itemsets(
        make_items_df(spark, BASKETS), 0.01, min_count=9, max_size=max_size
    )
    assert_itemsets_equal(itemsets_df, frequent_sets(BASKETS, 0.01, 9, max_size))


@pytest.mark.usefixtures("either_plan")
def test_groups_are_mined_independently_when_one_spans_multiple_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(mining, "_LANE_BITS", 1_000)
    monkeypatch.setattr(mining, "_GROUPS_WORTH_SORTING", 2)
    groups = {
        "hot": BASKETS[:300],
        "small": BASKETS[300:330],
        "one": [[98, 99]],
        None: BASKETS[330:],
    }
    rows = [(store, basket) for store, baskets in groups.items() for basket in baskets]
    itemsets_df = frequent_itemsets(
        create_local_df(spark, rows, "store string, items array<bigint>"),
        0.1,
        by="store",
    )
    assert collect_sorted_rows(itemsets_df) == sorted(
        (store, items, freq, len(baskets))
        for store, baskets in groups.items()
        for items, freq in frequent_sets(baskets, 0.1).items()
        if store
    )


@pytest.mark.parametrize(
    ("item_type", "items"),
    [("int", [3, -1, 0]), ("string", ["", 'it\'s \\ "é"', "\U0001f600"])],
)
def test_supports_int_and_string_items(spark, item_type, items):
    baskets = [items, items[:2], items[1:], None]
    assert_itemsets_equal(
        frequent_itemsets(make_items_df(spark, baskets, item_type=item_type), 0.5),
        frequent_sets(baskets[:3], 0.5),
    )


@pytest.mark.parametrize(
    ("basket", "message"), [([1, 1], "repeats an item"), ([1, None], "null item")]
)
def test_rejects_invalid_baskets(spark, basket, message):
    with pytest.raises(PySparkException, match=message):
        frequent_itemsets(make_items_df(spark, [basket]), 0.5)


@pytest.mark.parametrize(
    ("name", "value"),
    [
        *(("min_support", value) for value in (-0.1, 1.1, float("nan"))),
        ("num_partitions", 0),
        ("max_size", 0),
    ],
)
def test_rejects_invalid_arguments(spark, name, value):
    with pytest.raises(ValueError, match=name):
        frequent_itemsets(make_items_df(spark, [[1]]), **{name: value})


def test_closed_and_maximal_itemsets(spark):
    frequent = frequent_sets(BASKETS[:40], 0.05)
    itemsets_df = create_local_df(
        spark, list(frequent.items()), "items array<bigint>, freq bigint"
    )
    supersets = {
        items: [other for other in frequent if set(items) < set(other)]
        for items in frequent
    }
    closed = {
        items: freq
        for items, freq in frequent.items()
        if all(frequent[s] < freq for s in supersets[items])
    }
    assert_itemsets_equal(closed_itemsets(itemsets_df), closed)
    assert_itemsets_equal(
        maximal_itemsets(itemsets_df),
        {items: frequent[items] for items in frequent if not supersets[items]},
    )
