"""Itemset and rule stores: Parquet directories written by one job and read by downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from basketry.sources.tables import write_table


def save_itemsets(itemsets: DataFrame, path: str, overwrite: bool = False) -> int:
    """Save ``items, freq`` and return the number of itemsets written."""
    return write_table(
        itemsets.select(col("items").alias("itemset"), "freq"), path, overwrite
    )


def load_itemsets(
    spark: SparkSession, path: str, item_type: str = "bigint"
) -> DataFrame:
    """Load ``items, freq`` without validation."""
    return (
        spark.read.schema(f"itemset array<{item_type}>, freq bigint")
        .parquet(path)
        .toDF("items", "freq")
    )


def save_rules(rules: DataFrame, path: str, overwrite: bool = False) -> int:
    """Save rules, including ``rule_id`` if present, and return the number written."""
    columns = [
        name
        for name in ("rule_id", "antecedent", "consequent", "confidence")
        if name in rules.columns
    ]
    return write_table(rules.select(columns), path, overwrite)


def load_rules(spark: SparkSession, path: str, item_type: str = "bigint") -> DataFrame:
    """Load rules without validation. ``rule_id`` is null if the store has no IDs."""
    schema = f"rule_id bigint, antecedent array<{item_type}>, consequent {item_type}, confidence double"
    return spark.read.schema(schema).parquet(path)
