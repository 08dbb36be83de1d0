"""Shared infrastructure for streaming jobs: the file source, checkpointing and exactly-once writes."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketry.plans.lineage import counted
from basketry.sources.files import temporary_folder
from basketry.sources.tables import SCHEMAS

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_stream(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories, using a warehouse table's schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("recursiveFileLookup", True)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in one folder and resumes on restart.

    Spark replays an incomplete batch with the same batch ID, which serves as the table version, and the tables skip
    versions they have already committed. Writes are therefore exactly-once, provided that `apply` uses
    ``before=version`` when reading a table that it updates.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    def start(
        self,
        stream: DataFrame,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"5 minutes"``, or by default process available data and stop.

        The first run permanently fixes the number of state partitions. It defaults to the session's shuffle partitions.
        """
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        original_partitions = self._spark.conf.get(_PARTITIONS_SETTING)
        self._spark.conf.set(
            _PARTITIONS_SETTING, state_partitions or original_partitions
        )
        try:
            return writer.option(
                "checkpointLocation", f"{self._folder}/checkpoint"
            ).start()
        finally:
            self._spark.conf.set(_PARTITIONS_SETTING, original_partitions)

    def _on_batch(self, batch: DataFrame, version: int) -> None:
        """Stage the batch as Parquet before calling `apply`. This runs the stateful operators only once, however often
        their output is read, and lets later steps use adaptive query execution, which the streaming session disables.
        """
        with temporary_folder(self._spark) as folder:
            _, row_count = counted(
                batch, lambda df: df.write.parquet(f"{folder}/batch")
            )
            if row_count or version == 0:
                self.apply(
                    self._spark.read.schema(batch.schema).parquet(f"{folder}/batch"),
                    version,
                )


def get_batch_dates(batch: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a batch, for partition pruning."""
    return sorted(day for (day,) in batch.select(column).distinct().collect())
