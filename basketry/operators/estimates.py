"""Approximate aggregates with error bounds, using sketches or samples whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    when,
)

from basketry.operators.mining import frequent_itemsets
from basketry.operators.pairs import build_item_links
from basketry.operators.parsing import parse_baskets
from basketry.plans.lineage import counted

# 2^14 registers give distinct counts a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION_BITS = 14
_QUANTILE_ACCURACY = 2_000
# Probability that the sampling error for a single pattern exceeds the error bound.
_FAILURE_PROBABILITY_PER_PATTERN = 1e-10


def approximate_profile(baskets: DataFrame, by: str) -> DataFrame:
    """Return exact ``baskets`` and approximate ``distinct_items``, median and p99 length per group, including null."""
    entries = baskets.withColumn("length", size("items")).select(
        by, "length", posexplode_outer("items")
    )
    first_row_length = when(coalesce("pos", lit(0)) == 0, col("length"))
    quantiles = percentile_approx(first_row_length, [0.5, 0.99], _QUANTILE_ACCURACY)
    return entries.groupBy(by).agg(
        count(first_row_length).alias("baskets"),
        hll_sketch_estimate(hll_sketch_agg("col", _HLL_PRECISION_BITS)).alias(
            "distinct_items"
        ),
        quantiles[0].alias("median_length"),
        quantiles[1].alias("p99_length"),
    )


def build_reach_sketches(purchases: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the number of ``purchases`` and a bounded-size HyperLogLog ``sketch`` of the buyers per group."""
    sketch = hll_sketch_agg("user_key", _HLL_PRECISION_BITS)
    return purchases.groupBy(*by).agg(
        count("*").alias("purchases"), sketch.alias("sketch")
    )


def merge_reach_sketches(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up `build_reach_sketches` output into coarser groups. A user in several merged groups is counted once."""
    return sketches.groupBy(*by).agg(
        F.sum("purchases").alias("purchases"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Replace the sketch with its distinct count estimate, ``buyers``."""
    return sketches.withColumn(
        "buyers", least(hll_sketch_estimate("sketch"), "purchases")
    ).drop("sketch")


def required_sample_size(error: float, variance: float) -> int:
    """Return the sample size needed to estimate a proportion within ``error``, using Bernstein's inequality."""
    if not 0 < error < 1:
        raise ValueError(f"error must lie in (0, 1), got {error}")
    return math.ceil(
        2
        * (variance + error / 3)
        * math.log(2 / _FAILURE_PROBABILITY_PER_PATTERN)
        / error**2
    )


def sample_baskets(
    lines: DataFrame, sample_size: int, seed: int = 0
) -> tuple[DataFrame, float]:
    """Return a uniform sample of at least ``sample_size`` baskets (all, if fewer exist) and the sampling fraction.

    Lines are sampled before they are parsed. If too many turn out to be invalid, a larger sample is drawn.
    """
    fraction = min(1.0, 1.1 * sample_size / max(lines.count(), 1))
    while True:
        baskets, n_baskets = counted(
            parse_baskets(lines.select("line").sample(fraction, seed))
        )
        if n_baskets >= sample_size or fraction == 1:
            return baskets, fraction
        fraction = min(1.0, fraction * 1.1 * sample_size / max(n_baskets, 1))


def approximate_itemsets(
    lines: DataFrame, min_support: float, error: float, seed: int = 0
) -> DataFrame:
    """Return ``items, support`` for the frequent itemsets in a sample of lines, with support within ``error``."""
    baskets, _ = sample_baskets(lines, required_sample_size(error, variance=0.25), seed)
    return frequent_itemsets(baskets, min_support).select(
        "items", (col("freq") / col("baskets")).alias("support")
    )


def approximate_pairs(
    lines: DataFrame, min_support: float, error: float, seed: int = 0
) -> DataFrame:
    """Return ``item_a, item_b, estimate`` from a sample of lines, accurate to ``error`` times the total basket count.

    Includes every pair that meets ``min_support``, and none that falls below it by more than ``error``.
    """
    sample_size = max(
        required_sample_size(error, variance=1),
        required_sample_size(error / 2, variance=min_support),
    )
    baskets, fraction = sample_baskets(lines, sample_size, seed)
    estimate = F.round(col("together") / fraction).cast("bigint")
    return build_item_links(baskets, max(0.0, min_support - error / 2)).select(
        "item_a", "item_b", estimate.alias("estimate")
    )
