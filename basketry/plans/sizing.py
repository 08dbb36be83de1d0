"""Size checks for choosing between a small-data fast path and the general plan."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketry.plans.lineage import run_with_metrics

BROADCAST_LIMIT_SETTING = "spark.basketry.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 << 20
_BYTES_PER_VALUE = 16
_MIN_ROWS_PER_TASK = 500
_TARGET_ROWS_PER_TASK = 50_000


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates a DataFrame's in-memory size, including array elements and string bytes."""
    terms = [str(_BYTES_PER_VALUE * len(df.columns))]
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            terms.append(f"{_BYTES_PER_VALUE}L * coalesce(array_size(`{name}`), 0)")
        if "string" in dtype:
            terms.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return expr(f"coalesce(sum({' + '.join(terms)}), 0)")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size measured by `total_bytes` is within the limit. Otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df.sparkSession, size_bytes) else df


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare a lookup DataFrame with few rows per key for joins where the other side may be skewed.

    It is materialized, measured, and broadcast if small. Otherwise, adaptive query execution splits skewed partitions.
    That requires both sides to come directly from a shuffle, so it would not apply to an unmaterialized aggregation.
    """
    df, metrics = run_with_metrics(df, size=total_bytes(df))
    return broadcast_if_small(df, metrics["size"])


def collect_if_small(df: DataFrame, limit: int) -> list | None:
    """Collect a single-column DataFrame's values, or return ``None`` if over ``limit`` rows or the broadcast limit."""
    values = [row[0] for row in df.take(limit + 1)]
    size_bytes = sum(_BYTES_PER_VALUE + len(str(value)) for value in values)
    return (
        values
        if len(values) <= limit and fits_broadcast(df.sparkSession, size_bytes)
        else None
    )


def repartition_if_small(df: DataFrame, n_rows: int, key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across the available cores. Large ones are left unchanged."""
    task_slots = get_task_slots(df.sparkSession)
    n_tasks = min(task_slots, n_rows // _MIN_ROWS_PER_TASK)
    return (
        df.repartition(n_tasks, key)
        if n_tasks > 1 and n_rows < task_slots * _TARGET_ROWS_PER_TASK
        else df
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so that it becomes a local relation and needs no Spark job."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def get_task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_max_partitions(spark: SparkSession) -> int:
    """Return the maximum useful partition count for a stage."""
    return max(
        get_task_slots(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
