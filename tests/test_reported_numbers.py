"""Tests for the counts and rates that reports log in addition to returning rows."""

import pytest

from basketry.queries import baskets, recommendations, rules, stores


def test_logs_matching_basket_count(spark, awkward_warehouse, reported):
    n_matches = baskets.search_baskets(spark, awkward_warehouse).count()
    assert n_matches and reported() == [(n_matches,)]


def test_logs_audited_itemset_and_candidate_counts(spark, awkward_warehouse, reported):
    stores.audit_itemset_store(spark, awkward_warehouse)
    itemsets_df = stores.itemset_store(spark, awkward_warehouse)
    candidates_df = rules.rule_candidates(spark, awkward_warehouse)
    assert reported() == [
        (itemsets_df.count(), candidates_df.count()),
        (itemsets_df.count(),),
    ]


def test_logs_exported_line_counts(spark, awkward_warehouse, reported):
    counts_by_style = (
        stores.export_itemsets(spark, awkward_warehouse)
        .groupBy("style")
        .count()
        .collect()
    )
    n_rules = stores.export_rules(spark, awkward_warehouse).count()
    assert [n_lines for n_lines, _ in reported()] == [
        *(n_lines for _, n_lines in counts_by_style),
        n_rules,
    ]


def test_logs_holdout_rates(spark, small_warehouse, reported):
    outcomes = recommendations.holdout_evaluation(spark, small_warehouse).toPandas()
    [rates] = reported()
    assert rates["share_served"] == pytest.approx(outcomes["item"].notna().mean())
    assert rates["hit_rate"] == pytest.approx(outcomes.hit.mean())
