"""Item co-occurrence counts, nearest neighbours, substitutes and item-based recommendations."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
)

from basketry.functions.sets import item_type
from basketry.kernels.sparse import count_pairs, count_pairs_among
from basketry.operators.items import frequent_items, map_kept_items
from basketry.plans.lineage import counted
from basketry.plans.ordering import top_k_per_group, with_position
from basketry.plans.sizing import prepare_lookup, collect_if_small

_WEIGHT_SCALE = 1_000_000
# A dense co-occurrence matrix for this many items takes 64 MB.
_MAX_PAIR_TABLE_ITEMS = 4_096


def pair_counts(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return the co-occurrence count ``together`` for pairs of dictionary items, with ``item_a < item_b``.

    Baskets are never exploded into pairs. Each task aggregates its baskets in memory and emits one list of
    co-occurring items per item, so popular items do not skew the shuffle.
    """
    item_dtype = item_type(baskets).simpleString()
    schema = f"item_a {item_dtype}, item_b array<{item_dtype}>, together array<bigint>"
    sorted_baskets = baskets.select(sort_array("items").alias("items"))
    if known_items := collect_if_small(
        dictionary.select("item"), _MAX_PAIR_TABLE_ITEMS
    ):
        stripes = sorted_baskets.mapInArrow(
            partial(count_pairs_among, known=known_items), schema
        )
    else:
        stripes = map_kept_items(sorted_baskets, dictionary, count_pairs, schema)
    partial_counts = stripes.repartition("item_a").select(
        "item_a", inline(arrays_zip("item_b", "together"))
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def add_side_suffix(df: DataFrame, side: str) -> DataFrame:
    """Append ``_a`` or ``_b`` to every column name, for joining to one side of a pair table."""
    return df.toDF(*(f"{name}_{side}" for name in df.columns))


def build_item_links(
    baskets: DataFrame, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return frequent pairs ``item_a < item_b`` with basket counts for both items (``together``) and for ``either``."""
    dictionary = prepare_lookup(frequent_items(baskets, min_support, min_count))
    union_count = col("freq_a") + col("freq_b") - col("together")
    return (
        pair_counts(baskets, dictionary)
        .join(add_side_suffix(dictionary, "a"), "item_a")
        .filter(col("together") >= col("min_count_a"))
        .join(add_side_suffix(dictionary, "b"), "item_b")
        .select("item_a", "item_b", "together", union_count.alias("either"))
    )


def jaccard_similarity() -> Column:
    """Return the Jaccard similarity of a link's two items."""
    return col("together") / col("either")


def symmetrize_links(links: DataFrame) -> DataFrame:
    """Emit each link in both directions, as ``item`` and ``neighbour``."""
    directed_edges = (
        struct(col(source).alias("item"), col(target).alias("neighbour"))
        for source, target in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    return links.select(
        inline(array(*directed_edges)), *links.drop("item_a", "item_b").columns
    )


def similar_items(links: DataFrame, k: int) -> DataFrame:
    """Return each item's top ``k`` linked neighbours by ``similarity``."""
    neighbours = symmetrize_links(links).withColumn("similarity", jaccard_similarity())
    return top_k_per_group(neighbours, ["item"], [desc("similarity"), "neighbour"], k)


def recommend_by_neighbours(
    users: DataFrame, links: DataFrame, neighbours: int, k: int
) -> DataFrame:
    """Recommend each user's top ``k`` new items, scored by their summed weights as neighbours of the user's items.

    Weights are similarities in integer millionths, so sums do not depend on aggregation order.
    """
    weight = expr(f"CAST(together AS DECIMAL(20)) * {_WEIGHT_SCALE} DIV either")
    weighted_links = symmetrize_links(links).select(
        "item", "neighbour", weight.alias("weight")
    )
    top_neighbours = top_k_per_group(
        weighted_links, ["item"], [desc("weight"), "neighbour"], neighbours
    )

    # A self-link with a null weight flags the items that a user already has, which avoids an anti join.
    self_link = struct(
        col("item").alias("neighbour"), lit(None).cast("bigint").alias("weight")
    )
    targets = concat(collect_list(struct("neighbour", "weight")), array(self_link))
    neighbour_lookup = (
        top_neighbours.groupBy("item")
        .agg(targets.alias("targets"))
        .select("item", inline("targets"))
    )
    scores = (
        users.select("user_key", explode("items").alias("item"))
        .join(prepare_lookup(neighbour_lookup), "item")
        .groupBy("user_key", col("neighbour").alias("item"))
        .agg(
            F.sum("weight").alias("score"),
            bool_or(col("weight").isNull()).alias("is_held"),
        )
    )
    return top_k_per_group(
        scores.filter(~col("is_held")).drop("is_held"),
        ["user_key"],
        [desc("score"), "item"],
        k,
    )


def substitute_items(
    baskets: DataFrame, min_support: float, max_lift_percent: int
) -> DataFrame:
    """Return pairs of frequent items whose lift, as a percentage, is at most ``max_lift_percent``.

    Pairs that never co-occur are included. They are derived from the items missing from each co-occurrence list.
    """
    dictionary, n_items = counted(frequent_items(baskets, min_support))
    indexed_items = with_position(dictionary, ["item"], "code")
    items_a = add_side_suffix(indexed_items, "a")
    items_b = add_side_suffix(indexed_items, "b")
    cooccurrences = (
        pair_counts(baskets, dictionary)
        .join(items_b, "item_b")
        .groupBy("item_a")
        .agg(collect_list(struct("code_b", "together")).alias("met"))
    )

    nonzero_counts = coalesce("met", array())
    zero = lit(0).cast("bigint")
    missing_codes = array_except(
        sequence(col("code_a") + 1, lit(n_items - 1)), nonzero_counts["code_b"]
    )
    zero_counts = transform(
        missing_codes, lambda code: struct(code.alias("code_b"), zero.alias("together"))
    )
    pairs = (
        items_a.filter(col("code_a") < n_items - 1)
        .join(cooccurrences, "item_a", "left")
        .select("item_a", "freq_a", inline(concat(nonzero_counts, zero_counts)))
        .join(items_b, "code_b")
    )

    observed = col("together").cast("decimal(16,0)") * col("baskets_b").cast(
        "decimal(16,0)"
    )
    expected = col("freq_a").cast("decimal(16,0)") * col("freq_b").cast("decimal(16,0)")
    lift = observed.cast("double") / expected.cast("double")
    low_lift_pairs = pairs.filter(100 * observed <= max_lift_percent * expected)
    return low_lift_pairs.select(
        "item_a", "item_b", "freq_a", "freq_b", "together", lift.alias("lift")
    )
