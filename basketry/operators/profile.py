"""Exact profiling statistics for a basket or user file."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    size,
    struct,
    try_divide,
)

# Upper bounds of the default length buckets.
LENGTH_BOUNDS = (10, 100, 500, 800, 1000, 1195)


def length_histogram(
    baskets: DataFrame, bounds: Sequence[int] = LENGTH_BOUNDS
) -> DataFrame:
    """Compute a histogram of ``items`` lengths in one pass, as ``bucket, upper_bound, n_lines, total``.

    Upper bounds are inclusive, and a final unbounded bucket holds the remaining rows. Empty buckets are included.
    """
    if any(lower >= upper for lower, upper in pairwise(bounds)):
        raise ValueError(f"bounds must rise, got {list(bounds)}")
    bucket_index = sum(
        ((size("items") > bound).cast("int") for bound in bounds), lit(0)
    )
    buckets = (
        struct(
            lit(bucket).alias("bucket"),
            lit(bound).cast("int").alias("upper_bound"),
            count_if(col("bucket") == bucket).alias("n_lines"),
            count("*").alias("total"),
        )
        for bucket, bound in enumerate([*bounds, None])
    )
    return (
        baskets.select(bucket_index.alias("bucket"))
        .agg(array(*buckets).alias("all"))
        .select(inline("all"))
    )


def profile_baskets(baskets: DataFrame) -> DataFrame:
    """Return one row with ``n_lines``, ``malformed`` (null ``items``), ``distinct_items`` and min/max/mean length.

    Length is the number of distinct items in a basket. Each basket is counted on its first exploded row, so all
    statistics come from a single scan.
    """
    deduplicated = baskets.select(array_distinct("items").alias("items"))
    exploded = deduplicated.withColumn("length", array_size("items")).select(
        "length", posexplode_outer("items")
    )
    is_first = coalesce("pos", lit(0)) == 0
    item_stats = exploded.groupBy("col").agg(
        count_if(is_first).alias("lines"),
        count_if(col("length").isNull()).alias("malformed"),
        count("pos").alias("entries"),
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
    )
    n_lines, n_malformed = (
        coalesce(F.sum(name), lit(0)) for name in ("lines", "malformed")
    )
    return item_stats.agg(
        n_lines.alias("n_lines"),
        n_malformed.alias("malformed"),
        count("col").alias("distinct_items"),
        F.min("shortest").alias("min_length"),
        F.max("longest").alias("max_length"),
        try_divide(F.sum("entries"), n_lines - n_malformed).alias("mean_length"),
    )
