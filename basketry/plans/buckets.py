"""Bucketed intermediate tables that let large rows be cogrouped repeatedly without a shuffle."""

import uuid

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import LongType

from basketry.functions.sets import array_literal
from basketry.plans.lineage import new_scratch_path
from basketry.plans.sizing import get_max_partitions

# Unless this is disabled, Spark shuffles both sides of a cogroup that has keys besides the bucket column.
REQUIRE_ALL_CLUSTER_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"
_MAX_BUCKETS_SETTING = "spark.sql.sources.bucketing.maxBuckets"
_TRIES_PER_BUCKET = 16


class TaskBuckets:
    """Assigns up to ``n_splits`` numbered splits to buckets, with one bucket per task.

    Hashing the splits would distribute them unevenly across tasks. Instead, each bucket gets a key that hashes to it,
    and these keys are assigned to the splits round-robin.
    """

    def __init__(self, spark: SparkSession, n_splits: int | None = None):
        max_buckets = min(
            get_max_partitions(spark), int(spark.conf.get(_MAX_BUCKETS_SETTING))
        )
        self.size = min(n_splits or max_buckets, max_buckets)
        by_hash = spark.range(_TRIES_PER_BUCKET * self.size).groupBy(
            pmod(F.hash("id"), lit(self.size))
        )
        self._names = sorted(
            bucket_key for _, bucket_key in by_hash.min("id").collect()
        )

    def store(self, df: DataFrame, place: Column) -> DataFrame:
        """Materialize a DataFrame as a bucketed table, deriving each row's ``bucket`` from the split index ``place``.

        Spark reads bucketing metadata only from the catalog, so the table stays registered until it has been loaded.
        """
        spark = df.sparkSession
        table_name = f"basketry_{uuid.uuid4().hex}"
        writer = self._with_bucket(df, place).write.bucketBy(self.size, "bucket")
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark, "buckets")
        )
        try:
            return spark.table(table_name)
        finally:
            spark.sql(f"DROP TABLE {table_name}")

    def grouped(self, df: DataFrame, split_col: str, place: Column) -> GroupedData:
        """Group by ``split_col`` within the bucket derived from ``place``. Output of `store` is already bucketed."""
        if "bucket" not in df.columns:
            df = self._with_bucket(df, place).repartition(self.size, "bucket")
        # toDF assigns new expression IDs; cogroup rejects inputs that share a column from a common ancestor.
        return df.toDF(*df.columns).groupBy("bucket", split_col)

    def _with_bucket(self, df: DataFrame, place: Column) -> DataFrame:
        key_index = pmod(place, lit(len(self._names))).cast("int")
        return df.withColumn(
            "bucket", array_literal(self._names, LongType())[key_index]
        )
