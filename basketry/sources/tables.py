"""I/O for the warehouse, a directory of named Parquet tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.lineage import counted
from basketry.plans.sizing import get_task_slots
from basketry.sources.files import Location

# The columns the library reads. Explicit schemas avoid a schema inference job per table.
SCHEMAS = {
    "basket_lines": "basket_id bigint, store_id bigint, sold_at timestamp_ntz, received_at timestamp_ntz, line string",
    "dense_basket_lines": "basket_id bigint, line string",
    "user_lines": "user_key bigint, line string",
    "stored_itemsets": "itemset array<bigint>, freq bigint",
    "stored_rules": "rule_id bigint, antecedent array<bigint>, consequent bigint, confidence double",
    "result_lines": "run_name string, file_name string, byte_offset bigint, line string",
    "purchase_log": (
        "event_id bigint, receipt_id bigint, user_key bigint, item_id bigint, quantity int, "
        "event_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "offer_log": (
        "offer_id bigint, user_key bigint, item_id bigint, channel string, slot int, "
        "shown_at timestamp_ntz, received_at timestamp_ntz, clicked boolean"
    ),
    "item_catalog": "item_id bigint, title string, category string, price_cents bigint, in_stock boolean",
    "basket_searches": "search_id bigint, all_of array<bigint>, none_of array<bigint>",
    "lineitem": "l_orderkey bigint, l_partkey bigint",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "part": "p_partkey bigint, p_brand string",
    "events": "ts timestamp_ntz, user_id bigint, event_type string",
    "documents": "doc_id bigint, text string",
}

# Spark's default minimum file split size.
_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def table_path(folder: str, name: str) -> str:
    """Return the path of a warehouse table."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a text-heavy table, which costs far more to process than to scan.

    Repartition by the first column if the file splits would leave half the cores idle. Large tables are not shuffled.
    """
    df = read_table(spark, folder, name)
    size_bytes = Location(spark, table_path(folder, name)).size()
    num_tasks = min(get_task_slots(spark), size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks, df.columns[0])
        if num_tasks >= 2 * (1 + size_bytes // _SPLIT_BYTES)
        else df
    )


def write_table(df: DataFrame, path: str, overwrite: bool = False) -> int:
    """Write a DataFrame as Parquet via a staging directory and return the row count."""
    target = Location(df.sparkSession, path)
    return counted(
        df, lambda output_df: target.publish(output_df.write.parquet, overwrite)
    )[1]
