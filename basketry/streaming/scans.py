"""Streaming jobs that process point-of-sale scan events."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, when

from basketry.functions.times import truncate_to_day, interval, seconds_between
from basketry.operators.purchases import purchases
from basketry.operators.timeline import (
    attribute_conversions,
    merge_visits,
    build_partial_visits,
)
from basketry.plans.lineage import materialize
from basketry.plans.ordering import top_k_per_group
from basketry.plans.sizing import prepare_lookup
from basketry.sources.versioned import KeyedTable, VersionedTable
from basketry.streaming.job import StreamJob, get_batch_dates

_DAY = timedelta(days=1)
_DAY_ITEM_KEY = ["sold_on", "item"]


class DailyTopItems(StreamJob):
    """Maintains ``top``: each day's top ``k`` items by units sold. Purchases beyond ``max_delay`` go to ``late``.

    Each batch is deduplicated against earlier sales, looking up only its own receipts, and added to the stored totals.
    Totals never decrease, so only a day's previous top items and the items just sold need to be ranked.
    """

    def __init__(
        self, spark: SparkSession, folder: str, k: int = 20, max_delay: timedelta = _DAY
    ):
        super().__init__(spark, folder)
        self._k, self._max_delay = k, max_delay
        self._sales = VersionedTable(spark, f"{folder}/sales", partition_by=["sold_on"])
        self.late = VersionedTable(spark, f"{folder}/late")
        self._totals = KeyedTable(
            spark, f"{folder}/totals", _DAY_ITEM_KEY, partition_by=["sold_on"]
        )
        self.top = KeyedTable(spark, f"{folder}/top", ["sold_on", "position"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return purchases(stream).withColumn("sold_on", truncate_to_day(col("event_at")))

    def apply(self, batch: DataFrame, version: int) -> None:
        self.late.commit(batch.filter(_is_late(self._max_delay)), version)
        on_time = batch.filter(~_is_late(self._max_delay))
        is_affected = col("sold_on").isin(get_batch_dates(on_time, "sold_on"))
        self._sales.commit(self._unseen_sales(on_time, is_affected, version), version)

        n_receipts = count_distinct(
            when(col("is_new_on_receipt"), col("receipt_id"))
        ).alias("receipts")
        totals = (
            self._sales.added_in(version)
            .groupBy(_DAY_ITEM_KEY)
            .agg(F.sum("quantity").alias("units"), n_receipts)
        )
        if version:
            previous_totals = self._totals.read(
                before=version, among=totals.select(_DAY_ITEM_KEY)
            ).filter(is_affected)
            sums = (F.sum(name).alias(name) for name in ("units", "receipts"))
            totals = (
                totals.unionByName(previous_totals).groupBy(_DAY_ITEM_KEY).agg(*sums)
            )
        self._totals.upsert(totals, version)

        candidates = self._totals.added_in(version).drop("deleted")
        if version:
            previous_top = (
                self.top.read(before=version).filter(is_affected).drop("position")
            )
            candidates = candidates.unionByName(
                previous_top.join(candidates, _DAY_ITEM_KEY, "left_anti")
            )
        self.top.upsert(
            top_k_per_group(candidates, ["sold_on"], [desc("units"), "item"], self._k),
            version,
        )

    def _unseen_sales(
        self, scans: DataFrame, is_affected: Column, version: int
    ) -> DataFrame:
        """Deduplicate scans against earlier batches and flag whether each item ``is_new_on_receipt`` for that day."""
        keys = [*_DAY_ITEM_KEY, "receipt_id"]
        sales = scans.select(*keys, "event_id", "quantity").distinct()
        if not version:
            return sales.withColumn("is_new_on_receipt", lit(True))
        stored = self._sales.read(before=version).filter(is_affected)
        existing = materialize(
            stored.join(
                prepare_lookup(scans.select("receipt_id").distinct()),
                "receipt_id",
                "left_semi",
            )
        )
        existing_keys = existing.select(
            *keys, lit(False).alias("is_new_on_receipt")
        ).distinct()
        return (
            sales.join(existing, "event_id", "left_anti")
            .join(existing_keys, keys, "left")
            .fillna(True)
        )


class VisitBaskets(StreamJob):
    """Sessionizes each user's purchases into ``visits``, starting a new basket after inactivity longer than ``gap``.

    The table includes open visits. A batch may extend a visit or merge several, replacing their rows. Purchases
    beyond ``max_delay`` go to ``late``. Scans are deduplicated against a table of event IDs partitioned by day. A
    watermark would need less state, but would silently drop scans from files processed out of order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=30),
        max_delay: timedelta = _DAY,
    ):
        super().__init__(spark, folder)
        self._gap, self._max_delay = gap, max_delay
        self.late = VersionedTable(spark, f"{folder}/late")
        self._seen = VersionedTable(spark, f"{folder}/seen", partition_by=["day"])
        keys = ["ended_on", "user_key", "first_event_id"]
        self.visits = KeyedTable(
            spark, f"{folder}/visits", keys, partition_by=["ended_on"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return purchases(stream, with_user=True).withColumn(
            "day", truncate_to_day(col("event_at"))
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        on_time = batch.filter(~_is_late(self._max_delay))
        self.late.commit(batch.filter(_is_late(self._max_delay)), version)
        self._seen.commit(on_time.select("event_id", "day"), version)

        scans = on_time.select("event_id", "user_key", "item", "event_at").distinct()
        days = get_batch_dates(on_time, "day")
        if version and days:
            seen_events = self._seen.read(before=version).filter(col("day").isin(days))
            user_visits = self.visits.read(
                before=version, among=on_time.select("user_key").distinct()
            )
            reopened = user_visits.filter(
                col("ended_on") >= days[0] - _ceil_days(self._gap) * _DAY
            )
            partial_visits = build_partial_visits(
                scans.join(seen_events, "event_id", "left_anti"), self._gap
            )
            partial_visits = partial_visits.unionByName(reopened.drop("ended_on"))
        else:
            partial_visits = build_partial_visits(scans, self._gap)
            reopened = None
        visits = merge_visits(partial_visits, self._gap).withColumn(
            "ended_on", truncate_to_day(col("last_at"))
        )
        self.visits.upsert(visits, version, replacing=reopened)

    def baskets(self) -> DataFrame:
        """Return all visits so far as ``user_key, first_event_id, seconds, purchases, items``."""
        seconds = seconds_between(col("first_at"), col("last_at"))
        return self.visits.read().select(
            "user_key", "first_event_id", seconds.alias("seconds"), "purchases", "items"
        )


class OfferConversions(StreamJob):
    """Maintains ``offers``: one row per offer with its converting purchase. Consumes `build_offer_timeline` output.

    Offers and purchases can arrive in either order with unbounded delay, so no watermark could safely evict the state
    of a stream-stream join. Instead, the timeline is stored by day and each batch reprocesses only nearby days for
    its own users and items.
    """

    def __init__(
        self, spark: SparkSession, folder: str, attribution_window: timedelta = _DAY
    ):
        super().__init__(spark, folder)
        self._within = attribution_window
        self._timeline = VersionedTable(
            spark, f"{folder}/timeline", partition_by=["day"]
        )
        self.offers = KeyedTable(spark, f"{folder}/offers", ["offer_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn("day", truncate_to_day(col("at")))

    def apply(self, batch: DataFrame, version: int) -> None:
        self._timeline.commit(batch.dropna(subset="user_key"), version)
        offsets = [days * _DAY for days in range(_ceil_days(self._within) + 1)]
        offer_days = {
            day - offset for day in get_batch_dates(batch, "day") for offset in offsets
        }
        purchase_days = {day + offset for day in offer_days for offset in offsets}

        events = self._timeline.read().filter(col("day").isin(purchase_days))
        events = events.filter(col("offer_id").isNull() | col("day").isin(offer_days))
        batch_keys = prepare_lookup(batch.select("user_key", "item").distinct())
        affected = events.join(batch_keys, batch_keys.columns, "left_semi")
        anonymous = batch.filter(col("user_key").isNull())
        self.offers.upsert(
            attribute_conversions(affected.unionByName(anonymous), self._within),
            version,
        )


def _is_late(max_delay: timedelta) -> Column:
    return col("received_at") > col("event_at") + interval(max_delay)


def _ceil_days(length: timedelta) -> int:
    return math.ceil(length / _DAY)
