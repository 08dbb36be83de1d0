"""Row numbering and top-k selection without moving a whole table or group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)
from pyspark.sql.types import LongType

from basketry.functions.sets import array_literal
from basketry.plans.lineage import materialize

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_BITS = 33


def with_sort_key(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add an ID that increases, with gaps, in the given order. Materialize the result before reading it twice."""
    return df.orderBy(*order).withColumn(name, monotonically_increasing_id())


def with_position(
    df: DataFrame, order: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add consecutive zero-based row numbers in the given order.

    After a range sort, a row's position is its index within its partition plus the sizes of all preceding partitions.
    Only those sizes, one count per partition, are collected to the driver.
    """
    sorted_df = materialize(with_sort_key(df, order, name))
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    row_index = col(name).bitwiseAND((1 << _ROW_BITS) - 1)
    return sorted_df.withColumn(
        name, array_literal(offsets, LongType())[partition_id] + row_index
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    name: str = "position",
) -> DataFrame:
    """Keep each group's first ``k`` rows and number them from 0.

    Spark also applies rank limits of up to 1,000 before the shuffle, so a skewed group shuffles ``k`` rows per task.
    """
    ranked = df.withColumn(
        name, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(col(name) <= k).withColumn(name, col(name) - 1)
