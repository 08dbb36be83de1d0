"""Event-time operators: sessionizing purchases into visits and attributing conversions to offers.

Both would usually use one window per user, which sends all of a very active user's events to a single task. To avoid
this skew, events are pre-aggregated into short time buckets, and the per-user window sees only one row per bucket.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    posexplode,
    sort_array,
    struct,
    when,
)

from basketry.functions.times import interval, seconds_between, time_bucket
from basketry.plans.lineage import materialize
from basketry.plans.sizing import prepare_lookup

_CONVERSION_SLOT_SECONDS = 600


def build_partial_visits(purchases: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate purchases by user and time bucket. Buckets are ``gap`` long, so a partial visit never spans two visits.

    Partial and merged visits share the columns ``user_key, first_at, first_event_id, last_at, purchases, items``.
    """
    bucket = time_bucket(col("event_at"), int(gap.total_seconds()))
    first_event = F.min(
        struct(
            col("event_at").alias("first_at"), col("event_id").alias("first_event_id")
        )
    )
    partial_visits = purchases.groupBy("user_key", bucket).agg(
        first_event.alias("first"),
        F.max("event_at").alias("last_at"),
        count("*").alias("purchases"),
        collect_set("item").alias("items"),
    )
    return partial_visits.select("user_key", "first.*", "last_at", "purchases", "items")


def merge_visits(partial_visits: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each user's partial or previously merged visits that are at most ``gap`` apart."""
    partial_visits = materialize(partial_visits)
    user_window = Window.partitionBy("user_key").orderBy("first_at", "first_event_id")
    previous_end = F.max("last_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_visits.withColumn(
        "starts_visit", col("first_at") > previous_end + interval(gap)
    )
    visit_ids = flagged.select(
        "user_key",
        "first_event_id",
        count_if("starts_visit").over(user_window).alias("visit"),
    )

    visit_items = partial_visits.join(visit_ids, ["user_key", "first_event_id"]).select(
        "*", posexplode("items")
    )
    visits = visit_items.groupBy("user_key", "visit").agg(
        F.min(struct("first_at", "first_event_id")).alias("first"),
        F.max("last_at").alias("last_at"),
        F.sum(when(col("pos") == 0, col("purchases"))).alias("purchases"),
        sort_array(collect_set("col")).alias("items"),
    )
    return visits.select("user_key", "first.*", "last_at", "purchases", "items")


def build_offer_timeline(offers: DataFrame, purchases: DataFrame) -> DataFrame:
    """Union offers and purchases as ``user_key, item, at`` plus ``offer_id`` or ``event_id``. Supports streaming."""
    offer_events = offers.select(
        "user_key",
        col("item_id").alias("item"),
        col("shown_at").alias("at"),
        "offer_id",
    )
    purchase_events = purchases.select(
        "user_key", "item", col("event_at").alias("at"), "event_id"
    ).dropna(subset="user_key")
    return offer_events.unionByName(purchase_events, allowMissingColumns=True)


def attribute_conversions(timeline: DataFrame, max_delay: timedelta) -> DataFrame:
    """Return each ``offer_id`` with the ``event_id`` of the user's next purchase of the item and elapsed ``seconds``.

    Both are null unless that purchase occurs within ``max_delay``. This as-of join sorts instead of pairing offers
    with purchases: the next purchase is either in the offer's own time bucket or the first in a later bucket.
    """
    offer_events = timeline.dropna(subset="offer_id")
    offered_items = prepare_lookup(offer_events.select("user_key", "item").distinct())
    matching_purchases = timeline.dropna(subset="event_id").join(
        offered_items, ["user_key", "item"], "left_semi"
    )
    events = materialize(offer_events.unionByName(matching_purchases).distinct())

    keys = ["user_key", "item", "slot"]
    purchase = when(col("event_id").isNotNull(), struct("at", "event_id"))
    events = events.withColumns(
        {"slot": time_bucket(col("at"), _CONVERSION_SLOT_SECONDS), "purchase": purchase}
    )
    bucket_window = Window.partitionBy(keys).orderBy(desc("at"))
    offers = events.withColumn("in_slot", F.min("purchase").over(bucket_window)).dropna(
        subset="offer_id"
    )
    user_item_window = Window.partitionBy("user_key", "item").orderBy(desc("slot"))
    first_later_purchase = F.min(F.min("purchase")).over(
        user_item_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    buckets = events.groupBy(keys).agg(first_later_purchase.alias("later"))

    next_purchase = coalesce("in_slot", "later")
    conversion = when(
        next_purchase["at"] <= col("at") + interval(max_delay), next_purchase
    )
    return offers.join(buckets, keys, "left").select(
        "offer_id",
        conversion["event_id"].alias("event_id"),
        seconds_between(col("at"), conversion["at"]).alias("seconds"),
    )
