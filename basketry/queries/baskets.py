"""Queries for validating, profiling and exploring baskets before mining."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from basketry.functions.formats import format_items
from basketry.functions.lines import tokens
from basketry.functions.thresholds import DEFAULT_MIN_SUPPORT
from basketry.jobs.ingest import build_basket_file
from basketry.operators import baskets, duplicates, estimates, items, parsing, profile
from basketry.plans.lineage import (
    counted,
    materialize,
    new_scratch_path,
    with_column_no_pushdown,
)
from basketry.queries.warehouse import Warehouse

log = logging.getLogger(__name__)

# Required and excluded items for the default basket search.
SEARCH_ALL_OF = ("493", "122", "8", "121")
SEARCH_NONE_OF = ("49",)
# Near-duplicate thresholds. Baskets below min_size are skipped because they can match by chance.
NEAR_DUPLICATES = {"min_similarity": 0.8, "min_size": 20, "miss_rate": 0.01}


def validate_baskets(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Return every basket line that would fail mining, with the reason and the invalid token."""
    lines = Warehouse(spark, sf_dir).texts("basket_lines").select("basket_id", "line")
    return parsing.validate_baskets(lines, strict).drop("line")


def profile_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the size, item count and line lengths of the basket file and the user file."""
    basket_profile, user_profile = (
        profile.profile_baskets(
            parsing.parse_lines(Warehouse(spark, sf_dir).texts(table))
        ).select(lit(source).alias("source"), "*")
        for source, table in (("baskets", "basket_lines"), ("users", "user_lines"))
    )
    return basket_profile.union(user_profile)


def length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count user lines by raw token count, including malformed ones, to estimate the matching workload."""
    lines = Warehouse(spark, sf_dir).table("user_lines")
    return profile.length_histogram(lines.select(tokens(col("line")).alias("items")))


def search_baskets(
    spark: SparkSession,
    sf_dir: str,
    all_of: Sequence[str] = SEARCH_ALL_OF,
    none_of: Sequence[str] = SEARCH_NONE_OF,
) -> DataFrame:
    """Return the baskets with every token in ``all_of`` and none in ``none_of``, plus the ``total`` match count.

    Tokens are compared as exact strings.
    """
    lines = Warehouse(spark, sf_dir).table("basket_lines").filter("line IS NOT NULL")
    matches = baskets.search_baskets(
        with_column_no_pushdown(lines, "items", tokens(col("line"))), all_of, none_of
    )
    matches, total = counted(matches.select("basket_id"))
    log.info("%d baskets match", total)
    return matches.withColumn("total", lit(total).cast("bigint"))


def batch_basket_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of baskets that match each saved search."""
    warehouse = Warehouse(spark, sf_dir)
    return baskets.count_search_hits(
        warehouse.baskets(), warehouse.table("basket_searches")
    )


def frequent_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the items that meet the default minimum support, with their counts."""
    return items.frequent_items(
        Warehouse(spark, sf_dir).baskets(), DEFAULT_MIN_SUPPORT
    ).select("item", "freq")


def rank_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequent items ranked by descending frequency."""
    return items.rank_items(frequent_items(spark, sf_dir))


def prune_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prune each basket to its frequent items, most frequent first, with counts of the items kept and dropped."""
    baskets_df = (
        Warehouse(spark, sf_dir)
        .baskets()
        .select("basket_id", "items", size("items").alias("length"))
    )
    pruned = items.prune_baskets(baskets_df, materialize(frequent_items(spark, sf_dir)))
    n_kept = size("items")
    return pruned.select(
        "basket_id",
        format_items("items").alias("items"),
        n_kept.alias("kept"),
        (col("length") - n_kept).alias("dropped"),
    )


def distinct_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate identical baskets into one weighted row each."""
    deduplicated = baskets.deduplicate_baskets(Warehouse(spark, sf_dir).baskets())
    return deduplicated.select(
        format_items("items").alias("items"), size("items").alias("n_items"), "weight"
    )


def baskets_from_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a basket file from point-of-sale scans, one line per receipt with a purchase, and return its lines."""
    scans = Warehouse(spark, sf_dir).table("purchase_log")
    output_dir = new_scratch_path(spark, "basket-file")
    receipts = build_basket_file(
        scans, f"{output_dir}/D.dat", f"{output_dir}/quarantine"
    )
    return receipts.select(
        "receipt_id", "sold_on", "line", size("items").alias("n_items")
    )


def near_duplicate_baskets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find near-duplicate pairs of large baskets, such as reorders and double entries, which inflate support."""
    return duplicates.find_near_duplicate_pairs(
        Warehouse(spark, sf_dir).baskets(), **NEAR_DUPLICATES
    )


def duplicate_basket_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per near-duplicate basket, with the ``original`` to keep when deduplicating."""
    return duplicates.find_duplicate_groups(
        Warehouse(spark, sf_dir).baskets(), **NEAR_DUPLICATES
    )


def approx_basket_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each store's distinct item count and basket lengths in one pass, to help choose mining settings."""
    return estimates.approximate_profile(Warehouse(spark, sf_dir).baskets(), "store_id")
