"""Streaming jobs that process basket lines."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    lit,
    size,
    when,
)

from basketry.functions.thresholds import (
    DEFAULT_MIN_CONFIDENCE,
    DEFAULT_MIN_SUPPORT,
    validate_fraction,
    min_support_count_column,
)
from basketry.functions.times import truncate_to_day, truncate_to_week
from basketry.operators.items import item_counts, select_frequent
from basketry.operators.mining import (
    WATCH_FROM_SHARE_OF_SUPPORT,
    SearchSpace,
    pack_baskets,
)
from basketry.operators.parsing import is_valid_basket, parse_baskets, parse_lines
from basketry.operators.rules import RuleEvaluator, filter_valid_rules
from basketry.plans.lineage import materialize
from basketry.plans.sizing import create_local_df
from basketry.sources.versioned import KeyedTable, VersionedTable
from basketry.streaming.job import StreamJob, get_batch_dates

# Minimum count for watching an item. In a nearly empty window, every item meets the support threshold.
_FEWEST_TO_WATCH = 3


class BasketIngest(StreamJob):
    """Parses lines into ``baskets``, partitioned by day, and routes invalid ones to ``quarantine`` with a status."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.baskets = VersionedTable(
            spark, f"{folder}/baskets", partition_by=["sold_on"]
        )
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        items = col("items")
        status = (
            when(items.isNull(), "malformed")
            .when(is_valid_basket(items), "accepted")
            .otherwise("repeated_item")
        )
        sold_on = truncate_to_day(coalesce("sold_at", "received_at"))
        parsed = parse_lines(stream).withColumns({"status": status, "sold_on": sold_on})
        return parsed.withColumn("line", when(col("status") != "accepted", col("line")))

    def apply(self, batch: DataFrame, version: int) -> None:
        is_accepted = col("status") == "accepted"
        self.baskets.commit(batch.filter(is_accepted).drop("line", "status"), version)
        self.quarantine.commit(batch.filter(~is_accepted).drop("items"), version)

    def summary(self) -> DataFrame:
        """Return ``n_lines`` and accepted ``n_items`` per ``sold_on`` and ``status`` from the output tables."""
        accepted = self.baskets.read().select(
            "sold_on", lit("accepted").alias("status"), size("items").alias("n")
        )
        all_lines = accepted.union(
            self.quarantine.read().select("sold_on", "status", lit(0))
        )
        return all_lines.groupBy("sold_on", "status").agg(
            count("*").alias("n_lines"), F.sum("n").alias("n_items")
        )


class FrequentItemFeed(StreamJob):
    """Maintains item counts in Spark's state store and publishes the ``frequent`` items after each batch.

    The count threshold never decreases, so an item can only be frequent if it already was or its count just changed.
    A batch therefore never needs to scan the long tail of infrequent items.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT
    ):
        super().__init__(spark, folder)
        validate_fraction("min_support", min_support)
        self._min_support = min_support
        self.frequent = VersionedTable(spark, f"{folder}/frequent_items")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return item_counts(parse_baskets(stream.select("line")))

    def apply(self, batch: DataFrame, version: int) -> None:
        if version:
            batch = batch.union(
                self.frequent.read(before=version).select("item", "freq")
            )
        frequent = select_frequent(
            batch.groupBy("item").agg(F.max("freq").alias("freq")), self._min_support
        )
        support = col("freq") / col("baskets")
        self.frequent.commit(
            frequent.select("item", "freq", support.alias("support")),
            version,
            whole=True,
        )


class WindowItemsets(StreamJob):
    """Maintains frequent ``itemsets`` over sliding windows that start every Monday and span ``weeks`` weeks.

    Each batch computes item counts and bitmaps for its own baskets only and stores them by week. It then uses the
    stored data to re-mine all affected windows together, regardless of age. The bitmaps cover the *watched* items:
    those that have reached half the minimum support in any window. A week's earlier baskets are repacked only if an
    item that was not watched at packing time becomes frequent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        weeks: int = 2,
        min_support: float = DEFAULT_MIN_SUPPORT,
        min_count: int = 20,
    ):
        super().__init__(spark, folder)
        validate_fraction("min_support", min_support)
        self._weeks = weeks
        self._min_support = min_support
        self._min_count = min_count
        self._baskets, self._counts, self._blocks = (
            VersionedTable(spark, f"{folder}/{name}", ["week"])
            for name in ("baskets", "item_counts", "blocks")
        )
        self._watched = VersionedTable(spark, f"{folder}/watched_items")
        self.itemsets = KeyedTable(
            spark, f"{folder}/itemsets", ["window_start", "items"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _parse_weekly_baskets(stream).select(
            col("week_start").alias("week"), "items"
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        self._baskets.commit(batch, version)
        self._counts.commit(item_counts(batch, ["week"]), version)
        offsets = [timedelta(weeks=week) for week in range(self._weeks)]
        window_starts = {
            week - offset
            for week in get_batch_dates(batch, "week")
            for offset in offsets
        }
        weeks = {start + offset for start in window_starts for offset in offsets}
        is_affected = col("window_start").isin(window_starts)
        window_keys = ["window_start"]

        def assign_windows(df: DataFrame) -> DataFrame:
            window_start = explode(
                array(*(date_sub("week", offset.days) for offset in offsets))
            )
            return (
                df.filter(col("week").isin(weeks))
                .withColumn("window_start", window_start)
                .filter(is_affected)
            )

        counts = (
            assign_windows(self._counts.read())
            .groupBy(*window_keys, "item")
            .agg(F.sum("freq").alias("freq"))
        )
        watch_support = self._min_support * WATCH_FROM_SHARE_OF_SUPPORT
        candidates = materialize(
            select_frequent(
                counts,
                watch_support,
                min(self._min_count, _FEWEST_TO_WATCH),
                window_keys,
            )
        )
        threshold = min_support_count_column(
            col("baskets"), self._min_support, self._min_count
        )
        space = SearchSpace(
            candidates.withColumn("min_count", threshold).filter(
                col("freq") >= threshold
            ),
            *window_keys,
        )

        blocks = self._packed(
            batch, weeks, self._watch(candidates, space.items(), version), version
        )
        itemsets = space.frequent_sets(
            assign_windows(blocks).withColumnRenamed("window_start", "group")
        )
        stale_itemsets = (
            self.itemsets.read(before=version).filter(is_affected) if version else None
        )
        self.itemsets.upsert(itemsets, version, replacing=stale_itemsets)

    def _watch(self, candidates: DataFrame, frequent: DataFrame, version: int) -> int:
        """Add the candidates to the watched items and return the first version that covers all frequent items."""
        items = candidates.select("item").distinct()
        if version:
            items = items.join(self._watched.read(before=version), "item", "left_anti")
        self._watched.commit(items.withColumn("since", lit(version)), version)
        return (
            self._watched.read()
            .join(frequent, "item", "left_semi")
            .agg(F.max("since"))
            .first()[0]
            or 0
        )

    def _packed(
        self, batch: DataFrame, weeks: set[date], watched_since: int, version: int
    ) -> DataFrame:
        """Pack and commit the batch's bitmap blocks, then return all current blocks for the given weeks.

        A week's ``edition`` is the version at which it was last packed in full.
        """
        editions = dict.fromkeys(weeks, version)
        if version:
            stored = (
                self._blocks.read(before=version)
                .filter(col("week").isin(weeks))
                .groupBy("week")
                .max("edition")
            )
            editions |= {
                week: edition
                for week, edition in stored.collect()
                if edition >= watched_since
            }
        editions_df = broadcast(
            create_local_df(
                self._spark, list(editions.items()), "week date, edition bigint"
            )
        )

        needs_repack = col("week").isin(
            [week for week in weeks if editions[week] == version]
        )
        baskets = batch.filter(~needs_repack).unionByName(
            self._baskets.read().filter(needs_repack)
        )
        blocks = pack_baskets(
            baskets, self._watched.read(), "week", turn=version
        ).withColumnRenamed("group", "week")
        self._blocks.commit(blocks.join(editions_df, "week"), version)
        return self._blocks.read().join(editions_df, editions_df.columns)


class RuleMonitor(StreamJob):
    """Maintains ``weeks``: weekly match and confirmation counts per served rule, with a low-confidence ``alert``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DataFrame,
        min_confidence: float = DEFAULT_MIN_CONFIDENCE,
        min_held: int = 20,
    ):
        super().__init__(spark, folder)
        validate_fraction("min_confidence", min_confidence)
        self._min_confidence = float(min_confidence)
        self._min_held = min_held
        self._checker = RuleEvaluator(filter_valid_rules(rules))
        self.weeks = KeyedTable(
            spark,
            f"{folder}/weeks",
            ["rule_id", "week_start"],
            partition_by=["week_start"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _parse_weekly_baskets(stream)

    def apply(self, batch: DataFrame, version: int) -> None:
        keys = ["rule_id", "week_start"]
        counts = self._checker.evidence(batch, by=["week_start"], stored=True).select(
            *keys, "held", "confirmed"
        )
        if version:
            deltas = materialize(counts)
            stored = self.weeks.read(before=version, among=deltas.select(keys))
            stored = stored.filter(
                col("week_start").isin(get_batch_dates(deltas, "week_start"))
            ).select(deltas.columns)
            counts = (
                deltas.union(stored)
                .groupBy(keys)
                .agg(*(F.sum(name).alias(name) for name in ("held", "confirmed")))
            )
        confidence = col("confirmed") / col("held")
        alert = (col("held") >= self._min_held) & (confidence < self._min_confidence)
        self.weeks.upsert(
            counts.withColumns({"observed": confidence, "alert": alert}), version
        )


def _parse_weekly_baskets(stream: DataFrame) -> DataFrame:
    baskets = parse_baskets(stream.filter(col("sold_at").isNotNull()))
    return baskets.select(
        "basket_id", truncate_to_week(col("sold_at")).alias("week_start"), "items"
    )
