"""Tests for generating, validating, ranking and pruning association rules."""

import random

import pytest
from pyspark.sql.functions import col, lit

from basketry.functions.formats import format_rule, format_shortest_decimal
from basketry.operators.containment import PatternIndex
from basketry.operators.itemsets import (
    audit_itemsets,
    canonicalize_itemsets,
    find_invalid_itemsets,
    rule_candidates,
)
from basketry.operators.parsing import BadInputError
from basketry.operators.rules import (
    RULE_COLUMNS,
    RuleEvaluator,
    association_rules,
    prune_redundant_rules,
    rank_rules,
    rule_metrics,
    filter_valid_rules,
    validate_rules,
)
from basketry.plans.sizing import create_local_df
from basketry.sources.tables import SCHEMAS
from tests.golden import BASKETS, RULE_LINES
from tests.plain import RULE_SCHEMA, frequent_sets, collect_sorted_rows


def make_itemsets_df(spark, rows):
    return create_local_df(spark, list(rows), "items array<bigint>, freq bigint")


def test_ranked_rules_match_golden_output(spark):
    itemsets_df = make_itemsets_df(spark, frequent_sets(BASKETS, 0.3).items())
    assert rule_candidates(itemsets_df).count() == 28
    ranked_df = rank_rules(association_rules(itemsets_df)).select(
        "position", format_rule(*map(col, RULE_COLUMNS))
    )
    assert collect_sorted_rows(ranked_df) == list(enumerate(RULE_LINES))


@pytest.mark.parametrize("confidence", [-0.1, 1.1, float("nan")])
def test_rejects_invalid_min_confidence(spark, confidence):
    with pytest.raises(ValueError, match="min_confidence"):
        association_rules(make_itemsets_df(spark, []), confidence)


def test_metrics_do_not_overflow_when_count_products_exceed_64_bits(spark):
    scale = 10**11
    itemsets_df = make_itemsets_df(
        spark, [([1], 4 * scale), ([2], 5 * scale), ([1, 2], 4 * scale)]
    )
    metrics_df = rule_metrics(itemsets_df.withColumn("baskets", lit(10 * scale)))
    assert collect_sorted_rows(
        metrics_df,
        "consequent",
        "support",
        "confidence",
        "lift",
        "leverage",
        "conviction",
    ) == [
        pytest.approx((1, 0.4, 0.8, 2.0, 0.2, 3.0)),
        pytest.approx((2, 0.4, 1.0, 2.0, 0.2, None)),
    ]


def test_rule_validation(spark):
    invalid_rules = [
        (None, None, None, "no_antecedent"),
        ([], 1, 0.9, "no_antecedent"),
        ([1, None], 1, 0.9, "null_item"),
        ([1], None, 0.9, "null_item"),
        ([1, 2], 2, 7.0, "overlap"),
        *(
            ([1], 2, confidence, "bad_confidence")
            for confidence in (None, float("nan"), -0.01, 1.01)
        ),
    ]
    rules_df = create_local_df(
        spark,
        [*invalid_rules, ([3, 1, 3], 2, 0.0, None), ([1], 0, 1.0, None)],
        f"{RULE_SCHEMA}, due string",
    )
    assert [row.reason for row in validate_rules(rules_df).collect()] == [
        rule[-1] for rule in invalid_rules
    ]
    assert collect_sorted_rows(filter_valid_rules(rules_df), *RULE_COLUMNS) == [
        ((1,), 0, 1.0),
        ((1, 3), 2, 0.0),
    ]
    with pytest.raises(BadInputError, match="overlap"):
        validate_rules(rules_df.filter("due = 'overlap'"), strict=True)


def test_corrupt_itemset_store_is_canonicalized_and_audited(spark):
    valid_rows = [([2, 1], 3), ([1, 2, 2], 6), ([1], 5)]
    stored_df = make_itemsets_df(
        spark, [*valid_rows, (None, 1), ([1, None], 1), ([2], 0)]
    )
    assert collect_sorted_rows(find_invalid_itemsets(stored_df), "reason") == [
        ("bad_count",),
        ("no_items",),
        ("null_item",),
    ]
    assert collect_sorted_rows(audit_itemsets(canonicalize_itemsets(stored_df))) == [
        ((1,), 2, 6, 5, "count_above_subset"),
        ((2,), 1, 6, None, "missing_subset"),
    ]


@pytest.mark.usefixtures("either_plan")
def test_pruning_considers_all_proper_subsets_of_antecedent(spark):
    rng = random.Random(7)
    rule_keys = {
        (
            tuple(sorted(rng.sample(range(9), rng.randint(1, 6)))),
            rng.choice([20, 20, 21]),
        )
        for _ in range(90)
    }
    rules = sorted(
        (*rule_key, rng.choice([0.8, 0.9, 0.9, 1.2])) for rule_key in sorted(rule_keys)
    )
    expected = [
        r
        for r in rules
        if not any(
            set(s[0]) < set(r[0]) and s[1] == r[1] and s[2] >= r[2] for s in rules
        )
    ]
    assert (
        collect_sorted_rows(
            prune_redundant_rules(create_local_df(spark, rules, RULE_SCHEMA))
        )
        == expected
    )


@pytest.mark.usefixtures("either_plan")
def test_evidence_is_returned_for_every_duplicate_rule(spark):
    duplicates = [(1, [1], 2, 0.9), (1, [1], 2, 0.9), (None, [1], 2, None)]
    other_rules = [
        (1, [1, 2], 3, 0.9),
        (2, [], 3, 0.9),
        (3, [8], 9, 0.9),
        (4, None, 2, 0.9),
        (5, [1], None, 0.9),
    ]
    evaluator = RuleEvaluator(
        create_local_df(spark, duplicates + other_rules, SCHEMAS["stored_rules"])
    )
    rows = [(1, [1]), (2, [1, 2]), (3, [3, 2, 1]), (4, []), (5, None)]
    evidence_df = evaluator.evidence(
        create_local_df(spark, rows, "basket_id bigint, items array<bigint>")
    )
    assert collect_sorted_rows(
        evidence_df.fillna(0, "rule_id"), "rule_id", "held", "confirmed"
    ) == [
        (0, 3, 2),
        (1, 2, 1),
        (1, 3, 2),
        (1, 3, 2),
        (2, 5, 1),
        (3, 0, 0),
    ]


def test_only_duplicate_antecedent_consequent_pairs_are_joined_back_to_rules(
    large_store, monkeypatch
):
    lookup_dfs = []
    original_lookup = PatternIndex.lookup

    def spy_lookup(index, **options):
        lookup_dfs.append(original_lookup(index, **options))
        return lookup_dfs[-1]

    monkeypatch.setattr(PatternIndex, "lookup", spy_lookup)
    RuleEvaluator(large_store.union(large_store.filter("rule_id = 7")))
    assert [collect_sorted_rows(df, "consequent") for df in lookup_dfs] == [[(-7,)]]


def test_large_store_join_does_not_reindex_or_shuffle_antecedents(
    spark, large_store, plan_of
):
    baskets_df = create_local_df(
        spark, [(1, [3, 1_500, 9_000])], "basket_id bigint, items array<bigint>"
    )
    matches_df = PatternIndex(large_store, "antecedent", tested="consequent").join(
        baskets_df, "basket_id"
    )
    assert "antecedent" not in plan_of(matches_df)
    assert collect_sorted_rows(matches_df, "rule_id") == [(3,), (1_500,)]


def test_confidences_are_formatted_as_shortest_decimal(spark):
    expected = {
        0.0: "0.0",
        2.0**-44: "5.684341886080802E-14",
        5e-4: "5.0E-4",
        0.001: "0.001",
        0.8: "0.8",
        1.0: "1.0",
    }
    values_df = create_local_df(spark, [(value,) for value in expected], "value double")
    assert (
        dict(
            collect_sorted_rows(
                values_df.withColumn("text", format_shortest_decimal(col("value")))
            )
        )
        == expected
    )
