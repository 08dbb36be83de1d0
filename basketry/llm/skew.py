"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame

from basketry.llm.columns import unique_column_name
from basketry.plans.lanes import hash_partition_id
from basketry.plans.sizing import get_max_partitions


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting the key to spread its rows across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key needs one copy and a hot
    key one per task. ``df`` is read twice and should be materialized.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col, hash_partition_id(salt_by, get_max_partitions(df.sparkSession))
    )
    salted_lookup_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, salt_col], "left").drop(salt_col)
