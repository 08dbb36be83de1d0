"""User segmentation by k-means clustering on frequent items."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    count,
    explode_outer,
    greatest,
    lit,
    sequence,
    transform,
)

from basketry.functions.thresholds import validate_positive
from basketry.operators.items import frequent_items, rank_items
from basketry.plans.lineage import counted, materialize
from basketry.plans.sizing import prepare_lookup


def segment_users(
    users: DataFrame, k: int, min_support: float, restarts: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Cluster users by their frequent items, keeping the lowest-cost model of ``restarts`` k-means runs.

    Returns the assignments, ``user_key, segment, distance``, with the squared distance to the segment centroid, and
    the profiles, ``segment, size, item, share``. A segment with no frequent items has one row with a null item.
    """
    validate_positive("restarts", restarts)
    item_counts, n_items = counted(
        frequent_items(users, min_support).select("item", "freq")
    )
    ranks = prepare_lookup(rank_items(item_counts).drop("freq"))
    user_items = users.select("user_key", explode_outer("items").alias("item")).join(
        ranks, "item", "left"
    )
    encoded_users = user_items.groupBy("user_key").agg(
        collect_list("item_rank").alias("ranks")
    )
    assignments = _run_kmeans(encoded_users, n_items, k, restarts)

    member_items = assignments.select(
        "user_key", "segment", explode_outer("ranks").alias("item_rank")
    )
    segment_sizes = assignments.groupBy("segment").agg(count("*").alias("size"))
    segment_item_counts = member_items.dropna().groupBy("segment", "item_rank").count()
    shares = prepare_lookup(
        segment_sizes.join(segment_item_counts, "segment", "left").withColumn(
            "share", col("count") / col("size")
        )
    )
    return _compute_centroid_distances(member_items, shares), shares.join(
        ranks, "item_rank", "left"
    ).select("segment", "size", "item", "share")


def _run_kmeans(
    encoded_users: DataFrame, n_items: int, k: int, restarts: int
) -> DataFrame:
    if not n_items:
        return encoded_users.withColumn("segment", lit(0))
    multi_hot = transform(
        sequence(lit(0), lit(n_items - 1)), lambda rank: array_contains("ranks", rank)
    )
    features_df = materialize(
        encoded_users.withColumn(
            "features", array_to_vector(multi_hot.cast("array<double>"))
        )
    )
    seeds = range(restarts)
    candidates = (
        KMeans(k=k, maxIter=60, tol=0.02, seed=seed, predictionCol="segment").fit(
            features_df
        )
        for seed in seeds
    )
    best_model = min(candidates, key=lambda model: model.summary.trainingCost)
    return materialize(best_model.transform(features_df).drop("features"))


def _compute_centroid_distances(
    member_items: DataFrame, shares: DataFrame
) -> DataFrame:
    """Compute squared distances as the centroid's squared norm plus ``1 - 2 * share`` for each of the user's items."""
    squared_norms = shares.groupBy("segment").agg(
        F.sum(col("share") ** 2).alias("length")
    )
    shares_by_user = member_items.join(
        shares, ["segment", "item_rank"], "left"
    ).groupBy("user_key", "segment")
    terms = (
        shares_by_user.agg(F.sum(1 - 2 * col("share")).alias("own"))
        .join(prepare_lookup(squared_norms), "segment")
        .fillna(0.0)
    )
    return terms.select(
        "user_key",
        "segment",
        greatest(col("length") + col("own"), lit(0.0)).alias("distance"),
    )
