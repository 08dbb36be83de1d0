"""Check rule-to-user matching against brute force under each of the three join strategies."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size

from basketry.kernels.matching import first_matches
from basketry.operators.parsing import parse_users
from basketry.operators.recommend import (
    Recommender,
    match_rules,
    recommend,
    recommend_available,
    recommend_top_k,
    rule_closure,
)
from basketry.plans.sizing import BROADCAST_LIMIT_SETTING, create_local_df
from tests.plain import (
    RULE_SCHEMA,
    reference_best_match,
    make_items_df,
    sort_rows,
    matching,
    random_baskets,
    collect_sorted_rows,
)

USERS = [
    *random_baskets(8, 80, 900, 120),
    *[[0, 1, 2, 3]] * 40,
    list(range(900)),
    list(range(0, 900, 2)),
    [],
]


def make_rules():
    """Generate rules over enough items to cover bitmask-encoded, common and rare items."""
    rng = random.Random(9)
    antecedents = [items for items in random_baskets(10, 900, 900, 5) if items]
    antecedents += [rng.sample(user, 4) for user in USERS[:80] if len(user) > 4]
    rules = {
        (tuple(sorted(items)), rng.randrange(5, 30), rng.choice([0.8, 0.9, 1.0]))
        for items in antecedents
    }
    return sorted(rule for rule in rules if rule[1] not in rule[0])


RULES = make_rules()
# Per join strategy: the broadcast limit that triggers it for these rules, and its markers in the query plan.
JOIN_PLANS = {
    "all broadcast": (1 << 30, {"BroadcastHashJoin"}),
    "hot keys broadcast": (60_000, {"BroadcastHashJoin", "SortMergeJoin"}),
    "salted shuffle": (-1, {"SortMergeJoin", "_salt"}),
}


@pytest.fixture(params=JOIN_PLANS)
def any_join_plan(request, configure):
    limit, plan_markers = JOIN_PLANS[request.param]
    configure(BROADCAST_LIMIT_SETTING, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return plan_markers


@pytest.fixture
def users(spark):
    return make_items_df(spark, USERS, "user_key")


@pytest.fixture
def rules(spark):
    return create_local_df(spark, RULES, RULE_SCHEMA)


def test_every_match_is_found_once(users, rules, any_join_plan, plan_of):
    matches_df = match_rules(users, rules)
    assert (
        set(re.findall("BroadcastHashJoin|SortMergeJoin|_salt", plan_of(matches_df)))
        == any_join_plan
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (key, *rule) for key, user in enumerate(USERS) for rule in matching(user, RULES)
    )


@pytest.mark.usefixtures("any_join_plan")
def test_every_user_gets_the_best_match(users, rules):
    assert collect_sorted_rows(recommend(users, rules)) == [
        (key, *reference_best_match(user, RULES)) for key, user in enumerate(USERS)
    ]


def test_bitmap_matching_of_dense_rules_matches_reference(
    spark, users, rules, monkeypatch
):
    monkeypatch.setattr("basketry.operators.recommend._DENSE_RULES_WORTH_BITMAPS", 10)
    monkeypatch.setattr("basketry.operators.recommend._USERS_PER_LANE", 100)
    monkeypatch.setattr("basketry.plans.lanes.PATTERNS_PER_SHARD", 150)
    recommendations_df = recommend(
        users.union(
            create_local_df(spark, [(-1, None)], "user_key bigint, items array<bigint>")
        ),
        rules,
    )
    assert collect_sorted_rows(recommendations_df) == [
        (key, *reference_best_match(user, RULES))
        for key, user in enumerate([[], *USERS], -1)
    ]


def test_bitmap_kernel_finds_first_matches_across_batches(monkeypatch):
    monkeypatch.setattr("basketry.kernels.matching._WORDS_AT_ONCE", 6)
    ranked = sorted(RULES, key=lambda rule: (-rule[2], str(rule[1])))
    rules = pa.table(
        [range(len(ranked)), *zip(*ranked)],
        names=["priority", "antecedent", "consequent", "confidence"],
    )
    users = pa.table({"key": range(len(USERS)), "items": USERS})
    matches = first_matches(users, rules, ["key", "consequent", "confidence"])
    expected = [
        (key, *reference_best_match(user, RULES))
        for key, user in enumerate(USERS)
        if matching(user, RULES)
    ]
    assert sorted(tuple(row.values()) for row in matches.to_pylist()) == expected


@pytest.mark.usefixtures("either_plan")
def test_best_rules_and_usage_counts(users, rules):
    recommender = Recommender(rules)
    best_rules = [
        next(iter(matching(user, RULES)), (None, None, None)) for user in USERS
    ]
    assert collect_sorted_rows(recommender.best_rules(users)) == [
        (key, *rule) for key, rule in enumerate(best_rules)
    ]

    match_counts = Counter(rule for user in USERS for rule in matching(user, RULES))
    user_itemsets = [set(user) for user in USERS]
    expected_usage = [
        (
            *r,
            sum(user.issuperset(r[0]) for user in user_itemsets),
            match_counts[r],
            best_rules.count(r),
        )
        for r in RULES
    ]
    assert collect_sorted_rows(recommender.usage(users)) == expected_usage


def test_duplicate_rules_share_match_counts_and_only_top_ranked_is_selected(spark):
    duplicates = [(rule_id, [1], 2, 0.9 if rule_id else 0.8) for rule_id in range(3)]
    rules_df = create_local_df(
        spark, [*duplicates, (None, [3], 4, 0.9)], f"rule_id bigint, {RULE_SCHEMA}"
    )
    usage_df = Recommender(rules_df).usage(
        make_items_df(spark, [[1], [1, 2], [3]], "user_key")
    )
    counts = collect_sorted_rows(usage_df, "rule_id", "holders", "matched", "won")
    assert counts == [(None, 1, 1, 1), (0, 2, 1, 0), (1, 2, 1, 1), (2, 2, 1, 0)]


def test_ties_break_lexicographically_and_confidences_are_not_summed(spark):
    rules_df = create_local_df(
        spark,
        [([1], 9, 0.8), ([2], 9, 0.8), ([1], 10, 0.8), ([3], 0, 0.8)],
        RULE_SCHEMA,
    )
    users_df = make_items_df(spark, [[1, 2], [3], [4], None], "user_key")
    assert collect_sorted_rows(recommend(users_df, rules_df)) == [
        (0, 10, 0.8),
        (1, 0, 0.8),
        (2, None, None),
        (3, None, None),
    ]


def test_empty_rules_return_default_for_all_users(spark):
    recommendations_df = recommend(
        make_items_df(spark, [[1], []], "user_key"),
        create_local_df(spark, [], RULE_SCHEMA),
        default=0,
    )
    assert collect_sorted_rows(recommendations_df) == [(0, 0, None), (1, 0, None)]


def test_string_items(spark):
    rules_df = create_local_df(
        spark, [(["it's", "é"], "tea", 0.9)], RULE_SCHEMA.replace("bigint", "string")
    )
    users_df = make_items_df(spark, [["é", "it's"], ["é"]], "user_key", "string")
    assert collect_sorted_rows(recommend(users_df, rules_df, default="none")) == [
        (0, "tea", 0.9),
        (1, "none", None),
    ]


def test_recommend_top_k(users, rules):
    expected = []
    for key, user in enumerate(USERS):
        best_confidences = {}
        for _, item, confidence in matching(user, RULES):
            best_confidences.setdefault(item, confidence)
        expected += [
            (key, position, *entry)
            for position, entry in enumerate(list(best_confidences.items())[:3])
        ]
    assert (
        collect_sorted_rows(
            recommend_top_k(users, rules, 3),
            "user_key",
            "position",
            "item",
            "confidence",
        )
        == expected
    )


@pytest.mark.parametrize("dense_items", [300, 4096])
def test_bitmap_matching_supports_top_k_offers_and_rule_subsets(
    users, rules, monkeypatch, plan_of, dense_items
):
    monkeypatch.setattr("basketry.operators.recommend._DENSE_RULES_WORTH_BITMAPS", 10)
    monkeypatch.setattr("basketry.operators.recommend._DENSE_ITEMS", dense_items)
    monkeypatch.setattr("basketry.kernels.matching._WORDS_AT_ONCE", 40)
    monkeypatch.setattr("basketry.plans.lanes.PATTERNS_PER_SHARD", 300)
    recommender = Recommender(
        rules.withColumn("length", size("antecedent")), carried=["length"]
    )
    ranked_matches = [matching(user, RULES) for user in USERS]
    offers = [
        list(
            {
                item: max(r[2] for r in matches if r[1] == item)
                for _, item, _ in matches
            }.items()
        )
        for matches in ranked_matches
    ]

    offers_df = recommender.offers(users).drop("length")
    assert "CoGroupsInArrow" in plan_of(offers_df)
    assert collect_sorted_rows(offers_df) == sorted(
        (key, *offer) for key, user_offers in enumerate(offers) for offer in user_offers
    )
    expected_top_k = sorted(
        (key, *offer, position)
        for key, user_offers in enumerate(offers)
        for position, offer in enumerate(user_offers[:5])
    )
    assert (
        collect_sorted_rows(recommender.offers(users, k=5).drop("length"))
        == expected_top_k
    )
    confidences_df = recommender.best_confidences(
        users, {f"from_{n}": col("length") >= n for n in (1, 4)}
    )
    assert collect_sorted_rows(confidences_df) == [
        (key, *(next((r[2] for r in matches if len(r[0]) >= n), None) for n in (1, 4)))
        for key, matches in enumerate(ranked_matches)
    ]


def test_users_are_parsed_once_when_all_rules_are_dense(
    spark, rules, monkeypatch, plan_of
):
    monkeypatch.setattr("basketry.operators.recommend._DENSE_RULES_WORTH_BITMAPS", 10)
    lines = [(1, "0 1 2 3"), (1, "0 1 2 3"), (2, None), (3, "5000"), (None, "0 1")]
    recommendations_df = recommend(
        parse_users(create_local_df(spark, lines, "user_key bigint, line string")),
        rules,
    )
    assert "regexp_extract" not in plan_of(recommendations_df)
    expected = [
        (1, *reference_best_match([0, 1, 2, 3], RULES)),
        (2, None, None),
        (3, None, None),
    ]
    assert collect_sorted_rows(recommendations_df.fillna(0, "user_key")) == [
        (0, *reference_best_match([0, 1], RULES)),
        *expected,
    ]


def test_large_store_join_parses_users_once_and_salts_hot_key(
    spark, rules, configure, monkeypatch, plan_of
):
    monkeypatch.setattr("basketry.operators.containment._HOLDERS_WORTH_A_SALT", 10)
    configure(BROADCAST_LIMIT_SETTING, JOIN_PLANS["hot keys broadcast"][0])
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    users_df = parse_users(
        spark.range(300).selectExpr(
            "id AS user_key", "concat('5000 ', 6000 + id) AS line"
        )
    )
    matches_df = match_rules(
        users_df, rules.union(create_local_df(spark, [([5000], 1, 0.9)], RULE_SCHEMA))
    )
    plan = plan_of(matches_df)
    assert "regexp_extract" not in plan and "_salt" in plan and "5000" in plan
    assert collect_sorted_rows(matches_df) == [
        (key, (5000,), 1, 0.9) for key in range(300)
    ]


def test_usage_joins_once_without_shuffling_unmatched_or_hot_items(
    spark, large_store, shuffled_entries
):
    users = [
        [1_000 + key, 1_999, *range(5_000 + 10 * key, 5_010 + 10 * key)]
        for key in range(600)
    ]
    usage_df = Recommender(large_store).usage(
        make_items_df(spark, [*users, [1_999], [1_999, -1_999]], "user_key")
    )
    expected = [*((1_000 + key, 1, 1, 1) for key in range(600)), (1_999, 602, 601, 1)]
    assert (
        collect_sorted_rows(
            usage_df.filter("holders > 0"), "rule_id", "holders", "matched", "won"
        )
        == expected
    )
    assert len(shuffled_entries) == 1 and 600 <= shuffled_entries[0] < 800


def test_falls_back_to_most_popular_available_item(spark):
    users_df = make_items_df(spark, [[1], [2, 3], [3], [2, 3, 4], []], "user_key")
    rules_df = create_local_df(spark, [([1], 9, 1.0), ([1], 4, 0.8)], RULE_SCHEMA)
    available_df = create_local_df(spark, [(2,), (3,), (4,), (5,)], "item bigint")
    assert collect_sorted_rows(
        recommend_available(users_df, rules_df, available_df)
    ) == [
        (0, 4, 0.8, "rule"),
        (1, 4, None, "popular"),
        (2, 2, None, "popular"),
        (3, None, None, "none"),
        (4, 3, None, "popular"),
    ]


@pytest.mark.usefixtures("either_plan")
def test_closure_is_transitive_and_handles_cycles(spark):
    rules = [
        ([1], 2, 1.0),
        ([2], 3, 1.0),
        ([3], 1, 1.0),
        ([1, 3], 4, 1.0),
        ([1, 3], 4, 0.9),
        ([4, 9], 5, 1.0),
    ]
    inferred_df = rule_closure(
        make_items_df(spark, [[1], [3, 9], [7]], "user_key"),
        create_local_df(spark, rules, RULE_SCHEMA),
    )
    expected = [
        (0, 2, 1),
        (0, 3, 2),
        (0, 4, 3),
        (1, 1, 1),
        (1, 2, 2),
        (1, 4, 2),
        (1, 5, 3),
    ]
    assert collect_sorted_rows(inferred_df) == sort_rows(expected)
