"""Streaming recommendations for users and receipts. Rules are validated, ranked and indexed once per job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, size

from basketry.functions.formats import NO_RECOMMENDATION
from basketry.operators.parsing import parse_users
from basketry.operators.purchases import purchases
from basketry.operators.recommend import Recommender
from basketry.operators.rules import filter_valid_rules
from basketry.sources.versioned import KeyedTable, VersionedTable
from basketry.streaming.job import StreamJob


class UserRecommendations(StreamJob):
    """Appends the top recommendation for each incoming user line to ``answers``, or 0 if there is none."""

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        super().__init__(spark, folder)
        self._recommender = Recommender(filter_valid_rules(rules))
        self.answers = VersionedTable(spark, f"{folder}/answers")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_users(stream).select("user_key", "items")

    def apply(self, batch: DataFrame, version: int) -> None:
        self.answers.commit(
            self._recommender.recommend(batch, default=NO_RECOMMENDATION), version
        )


class ReceiptSuggestions(StreamJob):
    """Upserts one row per receipt into ``suggestions`` as its items are scanned.

    A scan can arrive at any time, so Spark's state store retains each receipt's items. Only the receipts updated by
    a batch are emitted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, rules: DataFrame):
        super().__init__(spark, folder)
        self._recommender = Recommender(filter_valid_rules(rules))
        self.suggestions = KeyedTable(spark, f"{folder}/suggestions", ["receipt_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            purchases(stream)
            .groupBy("receipt_id")
            .agg(collect_set("item").alias("items"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        receipts = batch.withColumn("n_items", size("items"))
        self.suggestions.upsert(
            self._recommender.recommend(receipts, "receipt_id", NO_RECOMMENDATION),
            version,
        )
