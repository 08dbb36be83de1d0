"""Itemset and pattern mining reports."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, lit, regexp_extract_all, size

from basketry.functions.formats import format_items
from basketry.functions.thresholds import DEFAULT_MIN_SUPPORT
from basketry.functions.times import truncate_to_day, start_of_day
from basketry.operators import estimates, itemsets, mining, patterns, sequences, utility
from basketry.operators.purchases import purchases, deduplicate_scans
from basketry.plans.lineage import (
    materialize,
    new_scratch_path,
    with_column_no_pushdown,
)
from basketry.queries.warehouse import Warehouse
from basketry.sources.stores import load_itemsets, save_itemsets

# Start date of the later period in reports that compare two periods.
LATE_PERIOD_START = date(2025, 2, 17)


def frequent_itemsets(
    spark: SparkSession, sf_dir: str, min_support: float = DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Mine all frequent itemsets with exact counts, save them as a model, and return the reloaded itemsets."""
    model_path = new_scratch_path(spark, "itemsets")
    save_itemsets(
        mining.frequent_itemsets(Warehouse(spark, sf_dir).baskets(), min_support),
        model_path,
    )
    return _format_itemsets(load_itemsets(spark, model_path), "freq")


def closed_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets with no superset of equal count. They determine the counts of all the others."""
    return _format_itemsets(
        itemsets.closed_itemsets(
            mining.frequent_itemsets(Warehouse(spark, sf_dir).baskets())
        ),
        "freq",
    )


def maximal_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return frequent itemsets with no frequent superset, as candidates for bundles."""
    return _format_itemsets(
        itemsets.maximal_itemsets(
            mining.frequent_itemsets(Warehouse(spark, sf_dir).baskets())
        ),
        "freq",
    )


def top_k_itemsets(spark: SparkSession, sf_dir: str, k: int = 1000) -> DataFrame:
    """Return the ``k`` most frequent itemsets of two or more items, without requiring a support threshold."""
    top_k_df = patterns.top_k_itemsets(Warehouse(spark, sf_dir).baskets(), k)
    return _format_itemsets(top_k_df, "position", "freq").select(
        "position", "items", "n_items", "freq"
    )


def low_support_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets of up to three items at 1% minimum support, far below the default."""
    return _format_itemsets(
        mining.frequent_itemsets(
            Warehouse(spark, sf_dir).baskets(), 0.01, min_count=5, max_size=3
        ),
        "freq",
    )


def itemsets_with_item(spark: SparkSession, sf_dir: str, item: int = 493) -> DataFrame:
    """Mine itemsets containing ``item`` at 4% support over all baskets, with their share of that item's baskets."""
    return _format_itemsets(
        patterns.itemsets_with_item(Warehouse(spark, sf_dir).baskets(), item, 0.04, 20),
        "freq",
        "share",
    )


def itemsets_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine frequent itemsets per store in one job to find store-specific patterns."""
    itemsets_df = mining.frequent_itemsets(
        Warehouse(spark, sf_dir).baskets(), min_count=20, by="store_id"
    )
    support = col("freq") / col("baskets")
    return itemsets_df.select(
        "store_id",
        format_items("items").alias("items"),
        "freq",
        support.alias("support"),
    )


def itemset_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which itemsets became, stayed or stopped being frequent between the earlier and later periods."""
    is_late = col("sold_at") >= start_of_day(LATE_PERIOD_START)
    drift_df = patterns.itemset_drift(
        Warehouse(spark, sf_dir).baskets(), is_late, DEFAULT_MIN_SUPPORT
    )
    return drift_df.withColumn("items", format_items("items"))


def high_value_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine itemsets of up to three items that account for at least 0.2% of revenue, regardless of support."""
    warehouse = Warehouse(spark, sf_dir)
    prices_df = (
        warehouse.table("item_catalog")
        .filter(col("price_cents") > 0)
        .withColumnRenamed("item_id", "item")
    )
    sales_df = deduplicate_scans(
        purchases(warehouse.table("purchase_log")), "receipt_id", "item", "quantity"
    )
    sales_df = sales_df.join(prices_df, "item").withColumn(
        "value", col("quantity") * col("price_cents")
    )
    itemsets_df = utility.high_value_itemsets(sales_df, Fraction(1, 500))
    return itemsets_df.select(
        format_items("items").alias("items"),
        "receipts",
        col("value").alias("value_cents"),
    )


def sequential_patterns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine sequences of two to four items that at least 2% of users buy in order on different days."""
    purchases_df = purchases(
        Warehouse(spark, sf_dir).table("purchase_log"), with_user=True
    )
    patterns_df = sequences.sequential_patterns(
        purchases_df.withColumn("day", truncate_to_day(col("event_at"))),
        0.02,
        min_count=10,
    )
    return patterns_df.select(
        format_items("pattern").alias("pattern"),
        size("pattern").alias("n_items"),
        "users",
    )


def word_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine sets of lowercase words at 45% minimum support, treating each document as a long basket of strings."""
    words = array_distinct(regexp_extract_all("text", lit("[a-z]+"), 0))
    documents_df = with_column_no_pushdown(
        Warehouse(spark, sf_dir).texts("documents"), "items", words
    )
    baskets_df = materialize(documents_df.select("items").filter(size("items") > 0))
    return _format_itemsets(mining.frequent_itemsets(baskets_df, 0.45), "freq")


def pattern_summary(spark: SparkSession, sf_dir: str, k: int = 15) -> DataFrame:
    """Summarize the baskets with up to ``k`` non-redundant itemsets, each with its usage count and entries saved."""
    summary_df = patterns.summarize_patterns(
        Warehouse(spark, sf_dir).baskets(), k, DEFAULT_MIN_SUPPORT
    )
    metric_cols = ["freq", "used", "saved"]
    return _format_itemsets(summary_df, "position", *metric_cols).select(
        "position", "items", "n_items", *metric_cols
    )


def approx_frequent_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate the frequent itemsets from a fixed-size sample, estimating each support to within 0.01."""
    lines_df = Warehouse(spark, sf_dir).texts("basket_lines")
    return _format_itemsets(
        estimates.approximate_itemsets(lines_df, DEFAULT_MIN_SUPPORT, error=0.01),
        "support",
    )


def _format_itemsets(itemsets_df: DataFrame, *extra_cols: str) -> DataFrame:
    return itemsets_df.select(
        format_items("items").alias("items"),
        size("items").alias("n_items"),
        *extra_cols
    )
