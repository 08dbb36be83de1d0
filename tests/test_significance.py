"""Check rule z-scores against raw basket counts, and FDR control against a reference Benjamini-Hochberg procedure."""

import math

import pytest

from basketry.operators.significance import compute_rule_z_scores, with_fdr_significance
from basketry.plans.sizing import create_local_df
from basketry.queries import rules, rules_sql
from basketry.queries.sql_parts import BASKETS, build_query
from tests.agreement import fetch_sql_rows
from tests.plain import collect_sorted_rows


def reference_z_score(
    baskets: list[set], antecedent: set, item: int, consequent: int
) -> float:
    conditional_baskets = [
        basket for basket in baskets if basket >= antecedent - {item}
    ]
    itemsets = set(), {item}, {consequent}, {item, consequent}
    n, a, b, f = (
        sum(basket >= items for basket in conditional_baskets) for items in itemsets
    )
    return (
        (f * n - a * b)
        * math.sqrt(n)
        / math.sqrt(a * (n - a) * b * (n - b) or math.inf)
    )


def reference_significance_flags(scores: list[float]) -> list[bool]:
    p_values = [math.erfc(score / math.sqrt(2)) / 2 for score in scores]
    passing_p_values = [
        p_value
        for k, p_value in enumerate(sorted(p_values), 1)
        if p_value <= 0.05 * k / len(scores)
    ]
    return [p_value <= max(passing_p_values, default=-1) for p_value in p_values]


@pytest.mark.parametrize(
    "warehouse", ["small_warehouse", "awkward_warehouse", "empty_warehouse"]
)
def test_significant_rules(spark, request, warehouse):
    warehouse_dir = request.getfixturevalue(warehouse)
    baskets = [
        set(items)
        for (items,) in fetch_sql_rows(
            warehouse_dir, build_query(BASKETS, "SELECT items FROM baskets")
        )
    ]
    actual = collect_sorted_rows(rules.significant_rules(spark, warehouse_dir))
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in fetch_sql_rows(warehouse_dir, rules_sql.ASSOCIATION_RULES)
    )
    for antecedent_text, consequent, score, _ in actual:
        antecedent = set(map(int, antecedent_text.split()))
        assert score == pytest.approx(
            min(
                reference_z_score(baskets, antecedent, item, consequent)
                for item in antecedent
            )
        )
    assert [row[3] for row in actual] == reference_significance_flags(
        [row[2] for row in actual]
    )


@pytest.mark.parametrize(
    "scores",
    [[1.9, 1.9, 1.8, 1.0], [50.0, 2.0, 1.7, 0.0, -3.0], [1.6], [1.7, 1.7, 1.7]],
)
def test_fdr_cutoff_is_largest_passing_p_value(spark, scores):
    flagged_df = with_fdr_significance(
        create_local_df(spark, list(enumerate(scores)), "test int, z double"), 0.05
    )
    assert [
        significant for *_, significant in collect_sorted_rows(flagged_df)
    ] == reference_significance_flags(scores)


def test_z_scores_do_not_overflow_when_count_products_exceed_64_bits(spark):
    scale = 10**12
    rows = [
        (items, count * scale, 10 * scale)
        for items, count in [([1], 5), ([2], 8), ([1, 2], 5)]
    ]
    scores_df = compute_rule_z_scores(
        create_local_df(spark, rows, "items array<int>, freq bigint, baskets bigint")
    )
    assert collect_sorted_rows(scores_df) == [
        ((1,), 2, pytest.approx(0.5 * math.sqrt(10 * scale)))
    ]
