"""Point-of-sale scan events. Rows with the same ``event_id`` are duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, sort_array, when


def purchases(scans: DataFrame, with_user: bool = False) -> DataFrame:
    """Filter scans to ``item`` sales, optionally to known users only. Excludes returns but does not deduplicate."""
    sales = scans.filter(
        col("item_id").isNotNull() & (col("quantity") > 0)
    ).withColumnRenamed("item_id", "item")
    return sales.filter(col("user_key").isNotNull()) if with_user else sales


def deduplicate_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns with duplicate scan events removed."""
    return scans.select("event_id", *columns).distinct().drop("event_id")


def find_invalid_scans(scans: DataFrame) -> DataFrame:
    """Find scans that are neither a sale nor a return, with a ``reason`` of ``no_item`` or ``no_quantity``."""
    reason = when(col("item_id").isNull(), "no_item").when(
        coalesce("quantity", lit(0)) == 0, "no_quantity"
    )
    return scans.withColumn("reason", reason).filter(col("reason").isNotNull())


def build_receipt_baskets(scans: DataFrame) -> DataFrame:
    """Return ``receipt_id, sold_on, items`` for every receipt with a purchase."""
    return (
        purchases(scans)
        .groupBy("receipt_id")
        .agg(
            F.min("event_at").cast("date").alias("sold_on"),
            sort_array(collect_set("item")).alias("items"),
        )
    )
