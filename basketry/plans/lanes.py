"""Partitioned pattern counting for when both the pattern table and the data table can be large.

The data is hash-partitioned into *lanes* and the patterns into *shards*, both of bounded size. Each kernel call
processes one lane and one shard and returns partial counts for Spark to sum. Data is not partitioned by item, so a
popular item cannot cause skew, and neither side is collected or broadcast.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from basketry.plans.sizing import get_max_partitions, get_task_slots

PATTERNS_PER_SHARD = 100_000
_RESULTS_PER_SHARD = 25_000_000
_SMALLEST_SHARE_OF_A_LANE = 64
_COPIES_WORTH_SPREADING = 64


def choose_partition_count(
    spark: SparkSession, size: int, capacity: int, wanted: int | None = None
) -> int:
    """Return a partition count that keeps each partition within ``capacity``.

    The count is at least ``wanted`` if given, and otherwise fills the cluster's task slots unless the data is tiny.
    """
    useful_parallelism = min(
        get_task_slots(spark), size * _SMALLEST_SHARE_OF_A_LANE // capacity
    )
    return max(1, math.ceil(size / capacity), wanted or useful_parallelism)


def hash_partition_id(key: Column | str, lanes: int) -> Column:
    """Hash a key to a partition ID in ``[0, lanes)``."""
    return pmod(xxhash64(key), lit(lanes)).cast("int")


def apply_in_lanes(
    data: DataFrame,
    patterns: DataFrame,
    kernel: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    *,
    lanes: int,
    shards: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Call ``kernel(lane, shard)`` for each pair of a non-empty data lane and a non-empty pattern shard.

    ``data`` must have an integer ``lane`` column, and ``lanes`` is the total lane count. Patterns are sharded by
    their first column. With ``by``, patterns are matched only against data in the same group, and must have a
    ``lanes`` column with that group's lane count.
    """
    group_lane_count = col("lanes") if by else lit(lanes)
    data = data.withColumn("shard", explode(sequence(lit(0), lit(shards - 1))))
    patterns = patterns.withColumn(
        "shard", hash_partition_id(patterns.columns[0], shards)
    )
    if lanes > _COPIES_WORTH_SPREADING:
        patterns = patterns.repartition(
            get_max_partitions(data.sparkSession), patterns.columns[0]
        )
    patterns = patterns.withColumn(
        "lane", explode(sequence(lit(0), group_lane_count - 1))
    )

    def apply_kernel(lane: pa.Table, shard: pa.Table) -> pa.Table:
        return kernel(lane, shard) if lane.num_rows and shard.num_rows else pa.table({})

    split_id = col("lane").cast("bigint") * shards + col("shard")
    # toDF assigns new expression IDs; cogroup rejects inputs that share a column from a common ancestor.
    left, right = (
        group_round_robin(
            df.toDF(*df.columns), by, ["lane", "shard"], split_id, lanes * shards
        )
        for df in (data, patterns)
    )
    return left.cogroup(right).applyInArrow(apply_kernel, schema)


def group_round_robin(
    df: DataFrame,
    by: Sequence[str],
    split_cols: Sequence[str],
    split_id: Column,
    n_splits: int,
) -> GroupedData:
    """Group by ``by`` and ``split_cols``, assigning each group's splits to tasks round-robin by ``split_id``.

    The splits are small but expensive to process. Hashing would distribute them unevenly, and adaptive query execution
    would coalesce them into a single task.
    """
    n_tasks = max(1, min(n_splits, get_max_partitions(df.sparkSession)))
    task_id = pmod(
        split_id + (F.hash(*by).cast("bigint") if by else 0), lit(n_tasks)
    ).cast("int")
    return (
        df.withColumn("task", task_id)
        .repartitionById(n_tasks, "task")
        .groupBy("task", *by, *split_cols)
    )


def choose_shard_count(patterns: int, results_per_pattern: int = 1) -> int:
    """Return a shard count that limits both the patterns and the potential results per shard."""
    return max(
        1,
        math.ceil(patterns / PATTERNS_PER_SHARD),
        math.ceil(patterns * results_per_pattern / _RESULTS_PER_SHARD),
    )
