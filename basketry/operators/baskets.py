"""Build, deduplicate and search baskets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    explode_outer,
    lit,
    sort_array,
)

from basketry.functions.sets import Item, contains_any
from basketry.operators.containment import PatternIndex
from basketry.plans.lineage import materialize
from basketry.plans.sizing import prepare_lookup


def to_baskets(df: DataFrame, keys: Sequence[Column | str], item_col: str) -> DataFrame:
    """Group a table with one item per row into one basket per key, dropping null and duplicate items."""
    return (
        df.filter(col(item_col).isNotNull())
        .groupBy(*keys)
        .agg(sort_array(collect_set(item_col)).alias("items"))
    )


def roll_up_baskets(
    baskets: DataFrame, parents: DataFrame, key: str = "basket_id"
) -> DataFrame:
    """Replace items with their ``parent``, such as a category. Drops items without a parent but keeps every basket."""
    basket_items = baskets.select(key, explode_outer("items").alias("item")).join(
        prepare_lookup(parents), "item", "left"
    )
    return basket_items.groupBy(key).agg(collect_set("parent").alias("items"))


def deduplicate_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row per distinct set of ``items``, with its basket count as ``weight``."""
    return baskets.groupBy(sort_array("items").alias("items")).agg(
        count("*").alias("weight")
    )


def search_baskets(
    baskets: DataFrame, all_of: Sequence[Item] = (), none_of: Sequence[Item] = ()
) -> DataFrame:
    """Return the baskets that contain every item in ``all_of`` and no item in ``none_of``."""
    predicate = col("items").isNotNull()
    for item in all_of:
        predicate &= array_contains("items", item)
    for item in none_of:
        predicate &= ~array_contains("items", item)
    return baskets.filter(predicate)


def count_search_hits(
    baskets: DataFrame, searches: DataFrame, key: str = "basket_id"
) -> DataFrame:
    """Count matching ``baskets`` and compute ``support`` for all ``search_id, all_of, none_of`` searches in one pass.

    Null arrays are treated as empty and null elements are ignored. An extra unfiltered search counts all baskets.
    """
    normalized_cols = {
        name: array_distinct(array_compact(coalesce(name, array())))
        for name in ("all_of", "none_of")
    }
    searches = searches.select("search_id", *normalized_cols).withColumn(
        "is_total", lit(False)
    )
    match_all_search = searches.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("is_total")
    )
    index = PatternIndex(
        searches.unionByName(match_all_search, allowMissingColumns=True).withColumns(
            normalized_cols
        ),
        "all_of",
    )

    hits = index.join(
        baskets.select(key, "items"), key, ~contains_any("items", "none_of")
    )
    hit_counts = materialize(hits.groupBy("search_id").agg(count("*").alias("baskets")))
    results = (
        index.patterns.filter(~col("is_total"))
        .select("search_id")
        .join(hit_counts, "search_id", "left")
        .fillna(0)
    )
    return results.withColumn(
        "support", col("baskets") / hit_counts.agg(F.max("baskets")).scalar()
    )
