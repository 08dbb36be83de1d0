"""Item reports: co-occurrence, co-purchase graph analysis and reach."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketry.functions.thresholds import DEFAULT_MIN_SUPPORT
from basketry.functions.times import truncate_to_week
from basketry.operators import coverage, estimates, graph, pairs
from basketry.operators.purchases import purchases, deduplicate_scans
from basketry.plans.lineage import new_scratch_path
from basketry.queries.warehouse import Warehouse
from basketry.sources.tables import write_table


def similar_items(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """Return each item's top ``k`` neighbours by co-purchase similarity ("often bought together")."""
    neighbours_df = pairs.similar_items(Warehouse(spark, sf_dir).links(), k)
    return neighbours_df.select(
        "item", "neighbour", "position", "together", "similarity"
    )


def substitute_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return likely substitutes: pairs of frequent items with a lift of at most 0.8."""
    return pairs.substitute_items(
        Warehouse(spark, sf_dir).baskets(), DEFAULT_MIN_SUPPORT, max_lift_percent=80
    )


def item_based_recommendations(
    spark: SparkSession, sf_dir: str, k: int = 5
) -> DataFrame:
    """Recommend from the ten nearest neighbours of each of a user's items, covering items too rare for rules."""
    warehouse = Warehouse(spark, sf_dir)
    recommendations_df = pairs.recommend_by_neighbours(
        warehouse.users(), warehouse.links(), neighbours=10, k=k
    )
    return recommendations_df.select("user_key", "item", "position", "score")


def item_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster items into connected components over edges with a Jaccard similarity of at least 0.2."""
    strong_edges_df = (
        Warehouse(spark, sf_dir).links().filter(5 * col("together") >= col("either"))
    )
    return graph.connected_components(strong_edges_df).toDF(
        "item", "cluster_id", "cluster_size"
    )


def item_centrality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each item's centrality in the co-purchase graph to find items that drive other sales."""
    return graph.centrality(
        Warehouse(spark, sf_dir).links().withColumnRenamed("together", "weight")
    )


def item_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect item communities from co-purchase edges alone, then join each item's category for comparison."""
    warehouse = Warehouse(spark, sf_dir)
    labels_df = graph.communities(
        warehouse.links().withColumn("weight", pairs.jaccard_similarity())
    )
    return labels_df.select("item", col("label").alias("community_id")).join(
        warehouse.categories(), "item", "left"
    )


def greedy_item_coverage(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """Select up to ``k`` items for a promotion by greedy maximum coverage of the baskets."""
    return coverage.greedy_item_coverage(Warehouse(spark, sf_dir).baskets(), k)


def approx_heavy_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate pair counts from a fixed-size sample, returning every pair with 1% support and none below 0.8%."""
    return estimates.approximate_pairs(
        Warehouse(spark, sf_dir).texts("basket_lines"), 0.01, error=0.002
    )


def approx_item_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return purchases and estimated buyers per item and week, plus totals merged from the saved weekly sketches."""
    purchases_df = purchases(
        Warehouse(spark, sf_dir).table("purchase_log"), with_user=True
    )
    weekly_df = deduplicate_scans(
        purchases_df.withColumn("week", truncate_to_week(col("event_at"))),
        "item",
        "week",
        "user_key",
    )
    sketches_df = estimates.build_reach_sketches(weekly_df, ["item", "week"])
    path = new_scratch_path(spark, "reach")
    write_table(sketches_df, path)

    saved_df = spark.read.schema(sketches_df.schema).parquet(path)
    overall_df = estimates.merge_reach_sketches(saved_df, ["item"]).withColumn(
        "period", lit("all")
    )
    periods_df = (
        saved_df.withColumn("period", col("week").cast("string"))
        .drop("week")
        .unionByName(overall_df)
    )
    return estimates.estimate_buyers(periods_df).select(
        "item", "period", "purchases", "buyers"
    )
