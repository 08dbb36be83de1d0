"""Rule-based recommendations and their evaluation reports."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, regexp_extract

from basketry.functions.formats import NO_RECOMMENDATION, format_items
from basketry.operators import evaluation
from basketry.operators import recommend as by_rules
from basketry.operators.baskets import to_baskets
from basketry.operators.mining import frequent_itemsets
from basketry.operators.purchases import purchases
from basketry.operators.rules import association_rules
from basketry.plans.lineage import counted, run_with_metrics
from basketry.plans.sizing import repartition_if_small
from basketry.queries.warehouse import Warehouse

log = logging.getLogger(__name__)


def brand_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the order tables to recommend the next brand for each customer.

    Each customer's brands serve as both a training basket and the recommendation input. The item is 0 if no rule
    matches.
    """
    warehouse = Warehouse(spark, sf_dir)
    brand_id = regexp_extract("p_brand", r"\ABrand#([0-9]{1,9})\z", 1).try_cast(
        "bigint"
    )
    brands_df = warehouse.table("part").select(
        col("p_partkey").alias("l_partkey"), brand_id.alias("brand")
    )
    orders_df = (
        warehouse.table("orders")
        .filter("o_custkey IS NOT NULL")
        .toDF("l_orderkey", "custkey")
    )
    purchases_df = (
        warehouse.table("lineitem")
        .join(brands_df, "l_partkey")
        .join(orders_df, "l_orderkey")
    )
    customers_df, n_customers = counted(to_baskets(purchases_df, ["custkey"], "brand"))
    rules_df = association_rules(frequent_itemsets(customers_df, 0.5))
    return by_rules.recommend(
        repartition_if_small(customers_df, n_customers, "custkey"),
        rules_df,
        "custkey",
        NO_RECOMMENDATION,
    )


def recommend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules and return each user's top recommendation with its confidence, or nulls if no rule matches."""
    warehouse = Warehouse(spark, sf_dir)
    return by_rules.recommend(warehouse.users(), warehouse.mined_rules())


def match_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all matching stored rules for each user."""
    warehouse = Warehouse(spark, sf_dir)
    return by_rules.match_rules(warehouse.users(), warehouse.rules()).drop("antecedent")


def recommend_with_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top item each user lacks and the stored rule that recommends it, or nulls if no rule matches."""
    warehouse = Warehouse(spark, sf_dir)
    best_df = (
        by_rules.Recommender(warehouse.rules())
        .best_rules(warehouse.users())
        .withColumnRenamed("consequent", "item")
    )
    return best_df.select(
        "user_key",
        "item",
        "confidence",
        "rule_id",
        format_items("antecedent").alias("antecedent"),
    )


def recommend_top_k(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Mine rules and return the top ``k`` recommendations for each user."""
    warehouse = Warehouse(spark, sf_dir)
    recommendations_df = by_rules.recommend_top_k(
        warehouse.users(), warehouse.mined_rules(), k
    )
    return recommendations_df.select("user_key", "item", "position", "confidence")


def recommend_in_stock(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend only in-stock items, falling back to popular ones when no rule matches."""
    warehouse = Warehouse(spark, sf_dir)
    in_stock_df = (
        warehouse.table("item_catalog")
        .filter("in_stock")
        .select(col("item_id").alias("item"))
    )
    return by_rules.recommend_available(
        warehouse.users(), warehouse.rules(), in_stock_df
    )


def item_audience(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` users to target in a campaign for each recommendable item."""
    warehouse = Warehouse(spark, sf_dir)
    audiences_df = by_rules.item_audiences(warehouse.users(), warehouse.rules(), k)
    return audiences_df.select(
        "item", "user_key", "position", "confidence", "audience_size"
    )


def rule_usage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count how often each stored rule matches and ranks first, to find unused and shadowed rules."""
    warehouse = Warehouse(spark, sf_dir)
    usage_df = by_rules.Recommender(warehouse.rules()).usage(warehouse.users())
    return usage_df.select("rule_id", "holders", "matched", "won")


def rule_closure(
    spark: SparkSession, sf_dir: str, min_confidence: float = 0.9
) -> DataFrame:
    """Forward-chain high-confidence rules from each user's items and return each inferred item with its step count."""
    warehouse = Warehouse(spark, sf_dir)
    return by_rules.rule_closure(
        warehouse.users(), warehouse.rules().filter(col("confidence") >= min_confidence)
    )


def holdout_evaluation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate the mined rules offline: hold out one item per user and check whether it is recommended."""
    warehouse = Warehouse(spark, sf_dir)
    results_df, metrics = run_with_metrics(
        evaluation.holdout_hits(warehouse.users(), warehouse.mined_rules()),
        share_served=avg(col("item").isNotNull().cast("int")),
        hit_rate=avg(col("hit").cast("int")),
    )
    log.info("Holdout: %s", metrics)
    return results_df


def recommendation_uptake(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each item, count how many of the users it was recommended to bought it."""
    warehouse = Warehouse(spark, sf_dir)
    recommendations_df = by_rules.recommend(warehouse.users(), warehouse.rules())
    return evaluation.uptake(
        recommendations_df, purchases(warehouse.table("purchase_log"), with_user=True)
    )
