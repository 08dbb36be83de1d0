"""Materialize intermediate results so that they survive executor loss.

All results are stored in the shared directory set by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid
from collections.abc import Callable
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, count, explode

Result = TypeVar("Result")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. If unset, use a temporary one in local mode and raise otherwise."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="basketry-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly compute a DataFrame and return a reliable checkpoint of it."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize_table(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Intended for iterative algorithms. A checkpoint inherits its plan's size estimate, which every join multiplies,
    whereas a table gives the next iteration its actual size.
    """
    path = new_scratch_path(frame.sparkSession, "step")
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def materialize_compact(frame: DataFrame) -> DataFrame:
    """Run `materialize_table` with zstd, for large rows such as item lists that benefit from stronger compression."""
    return materialize_table(frame, "zstd")


def run_with_metrics(
    frame: DataFrame,
    action: Callable[[DataFrame], Result] = materialize,
    **metrics: Column,
) -> tuple[Result, dict[str, Any]]:
    """Run an action on a DataFrame and return its result with aggregate metrics observed in the same pass."""
    observation = Observation()
    result = action(
        frame.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def counted(
    frame: DataFrame, action: Callable[[DataFrame], Result] = materialize
) -> tuple[Result, int]:
    """Run an action on a DataFrame and return its result with the row count observed in the same pass."""
    result, metrics = run_with_metrics(frame, action, rows=count("*"))
    return result, metrics["rows"]


def with_column_no_pushdown(frame: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that downstream filters do not recompute it.

    Catalyst pushes a filter through a projection by inlining the projected expression. It cannot do that through a
    generator, while filters on the other columns are still pushed down to the scan.
    """
    return frame.withColumn(name, explode(array(expr)))
