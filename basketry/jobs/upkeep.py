"""Serving tables for rules, user holdings and recommendations, and the jobs that update them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    xxhash64,
)

from basketry.functions.times import start_of_day, truncate_to_week
from basketry.operators.baskets import to_baskets
from basketry.operators.purchases import purchases
from basketry.operators.recommend import Recommender
from basketry.operators.rules import (
    RULE_COLUMNS,
    RULE_SIDES,
    deduplicate_rules,
    filter_valid_rules,
    validate_rules,
)
from basketry.plans.lineage import counted, materialize
from basketry.plans.sizing import prepare_lookup
from basketry.sources.files import Location, digest
from basketry.sources.tables import write_table
from basketry.sources.versioned import KeyedTable


class ServingRuleTable:
    """Serving table of association rules, keyed by antecedent and consequent."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, RULE_SIDES)

    def initialize(self, stored_rules: DataFrame, quarantine_path: str) -> None:
        """Initialize from a rule store, quarantining invalid rules and deduplicating by highest confidence."""
        write_table(validate_rules(stored_rules), quarantine_path)
        self.table.upsert(
            deduplicate_rules(filter_valid_rules(stored_rules).select(RULE_COLUMNS)), 0
        )

    def merge(self, new_rules: DataFrame) -> DataFrame:
        """Upsert new rules and return the merged rules with their ``old_confidence`` and ``change`` type."""
        version = self.table.next_version()
        self.table.upsert(new_rules.select(RULE_COLUMNS), version)
        old_rules = self.table.read(before=version).withColumnRenamed(
            "confidence", "old_confidence"
        )
        joined = old_rules.join(
            self.table.added_in(version).select(RULE_COLUMNS), RULE_SIDES, "full"
        )
        old_conf = col("old_confidence")
        new_conf = col("confidence")
        change_type = (
            when(old_conf.isNull(), "insert")
            .when(new_conf.isNull(), "keep")
            .otherwise("update")
        )
        return joined.select(
            *RULE_SIDES,
            coalesce(new_conf, old_conf).alias("confidence"),
            old_conf,
            change_type.alias("change"),
        )


class UserHoldingsTable:
    """Items each user currently owns, based on the latest scan by event time even if scans arrive out of order."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark, path, ["user_key", "item"], sequence=["event_at", "event_id"]
        )
        self._merged = Location(spark, f"{path}/_merged")

    def initialize(self, users: DataFrame) -> None:
        """Initialize the table from the users' item arrays."""
        null_event_cols = [
            lit(None).cast("timestamp_ntz").alias("event_at"),
            lit(None).cast("bigint").alias("event_id"),
        ]
        self.table.upsert(
            users.select("user_key", explode("items").alias("item"), *null_event_cols),
            0,
        )

    def apply(self, scans: DataFrame, delivery: int) -> None:
        """Merge a batch of scans: purchases add items and returns delete them. Batch IDs (``delivery``) must increase."""
        changes = scans.filter(
            "user_key IS NOT NULL AND item_id IS NOT NULL AND quantity <> 0"
        )
        latest_event = F.max(
            struct("event_at", "event_id", (col("quantity") < 0).alias("deleted"))
        )
        latest_changes = changes.groupBy("user_key", col("item_id").alias("item")).agg(
            latest_event.alias("last")
        )
        self.table.upsert(latest_changes.select("user_key", "item", "last.*"), delivery)

    def apply_weeks(self, scans: DataFrame) -> None:
        """Backfill from a scan log in weekly batches by arrival time. The log may end or resume mid-week.

        Each batch is identified by a digest of its event IDs, so a week is skipped only if exactly the same scans were
        already merged. Merging a scan is idempotent.
        """
        received_at = col("received_at")
        checksum = F.sum(xxhash64("event_id").cast("decimal(28,0)")).cast("string")
        for week_start, *fingerprint in sorted(
            scans.groupBy(truncate_to_week(received_at))
            .agg(count("*"), checksum)
            .collect()
        ):
            marker = self._merged / f"{digest(fingerprint)}.json"
            if not marker.exists():
                in_week = (received_at >= start_of_day(week_start)) & (
                    received_at < start_of_day(week_start + timedelta(weeks=1))
                )
                self.apply(scans.filter(in_week), self.table.next_version())
                marker.write_json(
                    {"week": str(week_start), "version": self.table.last_version()}
                )


class RecommendationTable:
    """Serving table with one recommended ``item`` per user, or null if no rule matches."""

    def __init__(self, spark: SparkSession, path: str, rules: DataFrame):
        self.table = KeyedTable(spark, path, ["user_key"])
        self._bought = KeyedTable(spark, f"{path}/_bought", ["user_key"])
        self._recommender = Recommender(rules)

    def initialize(self, users: DataFrame) -> None:
        """Write the initial recommendations for all users."""
        self.table.upsert(self._answers(users), 0)

    def refresh(self, users: DataFrame, scans: DataFrame) -> DataFrame:
        """Recompute recommendations for users with purchases, then upsert and return each ``old_item, new_item`` change.

        Purchase history is persisted, so ``scans`` only needs the events since the last refresh. Only items that
        appear in a rule are stored, which bounds the array size for high-volume accounts.
        """
        relevant = purchases(scans, with_user=True).join(
            prepare_lookup(self._recommender.items()), "item", "left_semi"
        )
        purchased = to_baskets(relevant, ["user_key"], "item")
        version = self._bought.next_version()
        if version:
            purchased = materialize(purchased)
            history = self._bought.read(among=purchased.select("user_key")).toDF(
                "user_key", "earlier"
            )
            items = array_union(coalesce("earlier", "items"), "items").alias("items")
            purchased = purchased.join(history, "user_key", "left").select(
                "user_key", items
            )
        self._bought.upsert(purchased, version)

        purchased = self._bought.added_in(version).select(
            "user_key", col("items").alias("bought")
        )
        buyers = users.join(purchased, "user_key").withColumn(
            "items", array_union("items", "bought")
        )
        existing = self.table.read(among=purchased.select("user_key")).toDF(
            "user_key", "old_item"
        )
        joined = existing.join(
            self._answers(buyers).toDF("user_key", "new_item"), "user_key"
        )
        changed, n_changed = counted(
            joined.filter(~col("old_item").eqNullSafe(col("new_item")))
        )
        if n_changed:
            self.table.upsert(
                changed.select("user_key", col("new_item").alias("item")),
                self.table.next_version(),
            )
        return changed

    def _answers(self, users: DataFrame) -> DataFrame:
        return self._recommender.recommend(users.select("user_key", "items")).drop(
            "confidence"
        )
