"""Brute-force Python reference implementations, and helpers to create and collect small DataFrames."""

import math
import random
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.sizing import create_local_df

RULE_SCHEMA = "antecedent array<bigint>, consequent bigint, confidence double"


def make_items_df(
    spark: SparkSession,
    item_lists: Sequence,
    id_col: str = "basket_id",
    item_type: str = "bigint",
) -> DataFrame:
    """Create a DataFrame with one row per item list, using its index as the ID."""
    return create_local_df(
        spark, list(enumerate(item_lists)), f"{id_col} bigint, items array<{item_type}>"
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting array values to tuples."""
    rows = (df.select(*columns) if columns else df).collect()
    return sort_rows(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def random_baskets(seed: int, count: int, items: int, longest: int) -> list[list[int]]:
    """Generate random baskets heavily skewed towards low item IDs."""
    rng = random.Random(seed)
    weights = [1 / (item + 2) for item in range(items)]
    return [
        list(set(rng.choices(range(items), weights, k=rng.randint(0, longest))))
        for _ in range(count)
    ]


def count_subsets(baskets: Iterable[Sequence], max_size: int = 99) -> Counter:
    """Count the baskets that contain each non-empty itemset of up to ``max_size`` items."""
    return Counter(
        subset
        for basket in baskets
        for size in range(1, min(len(basket), max_size) + 1)
        for subset in combinations(sorted(basket), size)
    )


def frequent_sets(
    baskets: Sequence[Sequence],
    min_support: float,
    min_count: int = 1,
    max_size: int = 99,
) -> dict:
    """Return the frequent itemsets and their counts."""
    threshold = max(min_count, math.ceil(min_support * len(baskets)))
    return {
        items: freq
        for items, freq in count_subsets(baskets, max_size).items()
        if freq >= threshold
    }


def reference_rules(itemsets: dict, min_confidence: float) -> list[tuple]:
    """Return ``(antecedent, consequent, confidence)`` for each rule that meets ``min_confidence``."""
    splits = (
        (items, tuple(x for x in items if x != item), item)
        for items in itemsets
        for item in items
    )
    rules = (
        (lhs, rhs, itemsets[items] / itemsets[lhs])
        for items, lhs, rhs in splits
        if lhs in itemsets
    )
    return sorted(rule for rule in rules if rule[2] >= min_confidence)


def matching(user_items: Iterable, rules: Iterable[tuple]) -> list[tuple]:
    """Return the rules that match a user's items, ordered by descending confidence."""
    item_set = set(user_items)
    matches = (
        rule
        for rule in rules
        if item_set.issuperset(rule[0]) and rule[1] not in item_set
    )
    return sorted(matches, key=lambda rule: (-rule[2], str(rule[1]), rule[0]))


def reference_best_match(user_items: Iterable, rules: Iterable[tuple]) -> tuple:
    """Return the recommended item and its confidence, or ``(None, None)`` if no rule matches."""
    return next((rule[1:] for rule in matching(user_items, rules)), (None, None))


def reference_components(edges: Iterable[tuple]) -> dict:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    components = {}
    for src, dst, *_ in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
