"""Helpers for adding columns to a DataFrame without affecting the caller's other columns."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, explode

from basketry.llm.kernels.batches import release_memory


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_batch_column(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[[pa.Array], pa.Array],
    input_col: Column,
) -> DataFrame:
    """Add a column by applying ``func`` to ``input_col`` in Arrow batches. No other column leaves the JVM.

    The input is routed through ``explode`` because Spark fails on a Python UDF whose argument contains nested lambdas.
    """

    @arrow_udf(return_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        results = func(values)
        release_memory()
        return results

    return df.withColumn(name, explode(array(input_col))).withColumn(
        name, apply_to_batch(name)
    )
