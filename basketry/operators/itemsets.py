"""Validate, deduplicate and audit itemset tables, and extract closed and maximal itemsets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    get,
    lit,
    reverse,
    size,
    when,
)

from basketry.functions.sets import to_sorted_set, has_null, is_null_or_empty
from basketry.operators.items import prune_baskets


def find_invalid_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the invalid rows with a ``reason``: ``no_items``, ``null_item`` or ``bad_count``."""
    return itemsets.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )


def filter_valid_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the valid rows unchanged."""
    return itemsets.filter(_invalid_reason().isNull())


def canonicalize_itemsets(itemsets: DataFrame) -> DataFrame:
    """Deduplicate valid itemsets, ignoring item order and repeated items, and keep the highest count for each."""
    return (
        filter_valid_itemsets(itemsets)
        .groupBy(to_sorted_set("items").alias("items"))
        .agg(F.max("freq").alias("freq"))
    )


def rule_candidates(itemsets: DataFrame) -> DataFrame:
    """Explode each itemset of size k >= 2 into k rows, with one item as ``consequent`` and the rest as ``antecedent``."""
    exploded = itemsets.filter(size("items") > 1).withColumn(
        "consequent", explode("items")
    )
    other_cols = [column for column in itemsets.columns if column != "items"]
    return exploded.select(
        array_remove("items", col("consequent")).alias("antecedent"),
        "consequent",
        *other_cols
    )


def with_antecedent_freq(itemsets: DataFrame, how: str = "inner") -> DataFrame:
    """Join `rule_candidates` to the frequency of their antecedent."""
    antecedents = itemsets.select(
        col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    return rule_candidates(itemsets).join(antecedents, "antecedent", how)


def audit_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the rule candidates that fail an integrity check: ``missing_subset`` or ``count_above_subset``."""
    subset_freq = col("antecedent_freq")
    problem = when(subset_freq.isNull(), "missing_subset").when(
        col("freq") > subset_freq, "count_above_subset"
    )
    return (
        with_antecedent_freq(itemsets, "left")
        .withColumn("problem", problem)
        .filter(col("problem").isNotNull())
    )


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no superset with the same count.

    Support never increases as an itemset grows, so it is enough to check supersets with one more item.
    """
    subsets = rule_candidates(itemsets).select(col("antecedent").alias("items"), "freq")
    return itemsets.join(subsets, ["items", "freq"], "left_anti")


def maximal_itemsets(itemsets: DataFrame) -> DataFrame:
    """Return the frequent itemsets that have no frequent superset."""
    return itemsets.join(
        rule_candidates(itemsets).select(col("antecedent").alias("items")),
        "items",
        "left_anti",
    )


def get_singleton_counts(itemsets: DataFrame) -> DataFrame:
    """Return ``item, freq`` for the itemsets of size 1."""
    return itemsets.filter(size("items") == 1).select(
        get("items", 0).alias("item"), "freq"
    )


def sort_items_rarest_first(itemsets: DataFrame) -> DataFrame:
    """Sort the items of each frequent itemset by ascending frequency, breaking ties by descending item."""
    return prune_baskets(itemsets, get_singleton_counts(itemsets)).withColumn(
        "items", reverse("items")
    )


def _invalid_reason() -> Column:
    return (
        when(is_null_or_empty("items"), "no_items")
        .when(has_null("items"), "null_item")
        .when(coalesce("freq", lit(0)) < 1, "bad_count")
    )
