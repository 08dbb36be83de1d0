"""High-utility itemset mining: the itemsets that generate the most revenue, regardless of frequency."""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    count,
    inline,
    least,
)

from basketry.functions.thresholds import validate_fraction, validate_positive
from basketry.kernels.sparse import value_extensions
from basketry.plans.lanes import (
    apply_in_lanes,
    choose_partition_count,
    hash_partition_id,
    choose_shard_count,
)
from basketry.plans.lineage import counted, run_with_metrics
from basketry.plans.sizing import prepare_lookup

_ENTRIES_PER_LANE = 2_000_000


def high_value_itemsets(
    sales: DataFrame, min_share: Fraction, max_size: int = 3
) -> DataFrame:
    """Return ``items, receipts, value`` for the itemsets worth at least ``min_share`` of total sales.

    ``sales`` has the columns ``receipt_id, item, value``. An itemset's value is the sum of its items' positive values
    over the receipts containing all of them. Unlike support, it can grow with the itemset, so the search prunes on an
    upper bound: the itemset's own value plus the most that the remaining items could add in each receipt.
    """
    validate_fraction("min_share", min_share)
    validate_positive("max_size", max_size)
    entries = sales.groupBy("receipt_id", "item").agg(F.sum("value").alias("value"))
    entries, sales_metrics = run_with_metrics(
        entries, value=F.sum(col("value").cast("decimal(28,0)"))
    )
    min_value = max(1, math.ceil(min_share * int(sales_metrics["value"] or 0)))

    items, item_metrics = run_with_metrics(
        _compute_item_upper_bounds(entries, max_size).filter(col("bound") >= min_value),
        items=count("*"),
        entries=F.sum("receipts"),
    )
    n_lanes = choose_partition_count(
        sales.sparkSession, item_metrics["entries"] or 0, _ENTRIES_PER_LANE
    )
    entries = entries.join(prepare_lookup(items.select("item")), "item", "left_semi")
    entries = entries.withColumn("lane", hash_partition_id("receipt_id", n_lanes))

    array_type = f"array<{entries.schema['item'].dataType.simpleString()}>"
    sum_cols = ["receipts", "value", "bound"]
    schema = ", ".join(
        [
            f"prefix {array_type}",
            f"item {array_type}",
            *(f"{name} array<bigint>" for name in sum_cols),
        ]
    )
    kernel = partial(value_extensions, max_size=max_size)
    levels = [items.select(array("item").alias("prefix"), *sum_cols)]
    n_prefixes = item_metrics["items"]
    while n_prefixes and len(levels) < max_size:
        n_shards = choose_shard_count(n_prefixes, item_metrics["items"])
        totals = (
            apply_in_lanes(
                entries,
                levels[-1].select("prefix"),
                kernel,
                schema,
                lanes=n_lanes,
                shards=n_shards,
            )
            .select("prefix", inline(arrays_zip("item", *sum_cols)))
            .groupBy(array_append("prefix", col("item")).alias("prefix"))
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
        )
        level, n_prefixes = counted(totals.filter(col("bound") >= min_value))
        levels.append(level)
    itemsets = reduce(DataFrame.union, levels).filter(col("value") >= min_value)
    return itemsets.select(col("prefix").alias("items"), "receipts", "value")


def _compute_item_upper_bounds(entries: DataFrame, max_size: int) -> DataFrame:
    """Return each item's receipt count, total value and an upper bound on the value of any itemset containing it."""
    receipts = entries.groupBy("receipt_id").agg(
        F.sum("value").alias("total"), F.max("value").alias("dearest")
    )
    upper_bound = least("total", col("value") + (max_size - 1) * col("dearest"))
    return (
        entries.join(prepare_lookup(receipts), "receipt_id")
        .groupBy("item")
        .agg(
            count("*").alias("receipts"),
            F.sum("value").alias("value"),
            F.sum(upper_bound).alias("bound"),
        )
    )
