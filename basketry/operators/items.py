"""Count items, build the dictionary of frequent items, and filter baskets against a dictionary."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    struct,
    when,
)

from basketry.functions.sets import array_literal, filter_elements_in, item_type
from basketry.functions.thresholds import (
    validate_fraction,
    validate_positive,
    min_support_count_column,
)
from basketry.kernels.arrays import filter_known_items
from basketry.plans.lineage import materialize
from basketry.plans.ordering import with_position
from basketry.plans.sizing import prepare_lookup, collect_if_small

BatchKernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

# Dictionaries up to these sizes are inlined in the query plan: as a hash set, or as a list scanned for each row.
_MAX_INLINE_SET_ITEMS = 20_000
_MAX_INLINE_LIST_ITEMS = 512


def item_counts(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``item, freq`` per group, plus a null-item row with the basket count computed in the same pass.

    Empty baskets are counted and null baskets are not. Counts from several inputs can be summed, and the input may
    be a streaming DataFrame.
    """
    entries = baskets.select(
        *by, posexplode(concat(array(lit(None)), "items")).alias("place", "item")
    )
    is_invalid_null = col("item").isNull() & (col("place") > 0)
    increment = when(
        is_invalid_null, raise_error("A basket holds a null item")
    ).otherwise(1)
    return entries.groupBy(*by, "item").agg(F.sum(increment).alias("freq"))


def select_frequent(
    counts: DataFrame, min_support: float, min_count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Filter `item_counts` output to frequent items, adding each group's ``baskets`` total and ``min_count``."""
    validate_fraction("min_support", min_support)
    validate_positive("min_count", min_count)
    # Neither read of the counts filters directly on the item. That predicate would be pushed below the aggregation
    # and force a separate scan for each read.
    if by:
        totals = counts.groupBy(*by).agg(F.max("freq").alias("baskets"))
        counts = counts.filter(col("freq") >= min_count).join(totals, list(by))
    else:
        counts = counts.withColumn("baskets", counts.agg(F.max("freq")).scalar())
    item_freq = when(col("item").isNotNull(), col("freq"))
    return counts.withColumn(
        "min_count", min_support_count_column(col("baskets"), min_support, min_count)
    ).filter(item_freq >= col("min_count"))


def frequent_items(
    baskets: DataFrame, min_support: float, min_count: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``item, freq, baskets, min_count`` where ``freq >= max(min_count, ceil(min_support * baskets))``.

    With ``by``, each group has its own threshold, and baskets with a null grouping key are excluded.
    """
    return select_frequent(item_counts(baskets, by), min_support, min_count, by)


def rank_items(dictionary: DataFrame) -> DataFrame:
    """Add a zero-based ``item_rank``, ordered by descending ``freq`` and then by ``item``."""
    return with_position(dictionary, [desc("freq"), "item"], "item_rank")


def filter_basket_items(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Drop items that are not in the dictionary. Baskets left empty are kept; item order is not guaranteed."""
    known_items = collect_if_small(dictionary.select("item"), _MAX_INLINE_SET_ITEMS)
    if known_items is None:
        return _prune_by_join(baskets, dictionary.select("item", lit(0).alias("freq")))
    return baskets.withColumn("items", filter_elements_in("items", known_items))


def map_kept_items(
    baskets: DataFrame, dictionary: DataFrame, kernel: BatchKernel, schema: str
) -> DataFrame:
    """Apply `filter_basket_items`, then ``mapInArrow``. A small dictionary is applied in Arrow, which is faster."""
    values = collect_if_small(dictionary.select("item"), _MAX_INLINE_SET_ITEMS)
    if values is None:
        return filter_basket_items(baskets, dictionary).mapInArrow(kernel, schema)
    known_items = pa.array(values)
    return baskets.mapInArrow(
        lambda batches: kernel(
            filter_known_items(batch, known_items) for batch in batches
        ),
        schema,
    )


def prune_baskets(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Filter like `filter_basket_items`, sorting the remaining items by descending dictionary ``freq``, then item."""
    ranked_items = collect_if_small(
        dictionary.orderBy(desc("freq"), "item").select("item"), _MAX_INLINE_LIST_ITEMS
    )
    if ranked_items is None:
        return _prune_by_join(baskets, dictionary.select("item", "freq"))
    return baskets.withColumn(
        "items",
        array_intersect(array_literal(ranked_items, item_type(baskets)), "items"),
    )


def _prune_by_join(baskets: DataFrame, dictionary: DataFrame) -> DataFrame:
    with_ids = materialize(baskets.withColumn("_basket", monotonically_increasing_id()))
    sorted_items = sort_array(collect_list(struct(-col("freq"), "item")))["item"]
    matched = (
        with_ids.select("_basket", explode("items").alias("item"))
        .join(prepare_lookup(dictionary), "item")
        .groupBy("_basket")
        .agg(sorted_items.alias("_kept"))
    )
    pruned = with_ids.join(matched, "_basket", "left").withColumn(
        "items", coalesce("_kept", F.slice("items", 1, 0))
    )
    return pruned.select(baskets.columns)
