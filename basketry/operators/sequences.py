"""Sequential pattern mining: items that many users buy in the same order, on different days."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    inline,
)

from basketry.functions.thresholds import validate_fraction, min_support_count
from basketry.kernels.sequences import count_followers
from basketry.plans.lanes import (
    apply_in_lanes,
    choose_partition_count,
    hash_partition_id,
    choose_shard_count,
)
from basketry.plans.lineage import counted, materialize, run_with_metrics
from basketry.plans.sizing import prepare_lookup

_EVENTS_PER_LANE = 2_000_000


def sequential_patterns(
    events: DataFrame, min_support: float, min_count: int = 1, max_length: int = 4
) -> DataFrame:
    """Mine frequent sequences of two or more items from ``user_key, day, item`` events, as ``pattern, users``.

    A user supports a pattern if its items occur on strictly increasing days, with gaps allowed. Patterns grow by
    one item per pass. Even a very active user contributes at most one row per day and frequent item.
    """
    validate_fraction("min_support", min_support)
    if max_length < 2:
        raise ValueError(f"max_length must be at least 2, got {max_length}")
    events = materialize(events.select("user_key", "day", "item").distinct())
    min_users = min_support_count(
        events.select("user_key").distinct().count(), min_support, min_count
    )

    items = events.groupBy("item").agg(
        count_distinct("user_key").alias("users"), count("*").alias("events")
    )
    items, metrics = run_with_metrics(
        items.filter(col("users") >= min_users),
        items=count("*"),
        events=F.sum("events"),
    )
    n_lanes = choose_partition_count(
        events.sparkSession, metrics["events"] or 0, _EVENTS_PER_LANE
    )
    events = events.join(prepare_lookup(items.select("item")), "item", "left_semi")
    events = events.withColumn("lane", hash_partition_id("user_key", n_lanes))

    array_type = f"array<{events.schema['item'].dataType.simpleString()}>"
    schema = f"prefix {array_type}, item {array_type}, users array<bigint>"
    level = items.select(array("item").alias("pattern"))
    n_patterns = metrics["items"]
    levels = []
    for length in range(1, max_length):
        n_shards = choose_shard_count(n_patterns, metrics["items"])
        support_counts = (
            apply_in_lanes(
                events,
                _generate_candidates(level, length),
                count_followers,
                schema,
                lanes=n_lanes,
                shards=n_shards,
            )
            .select("prefix", inline(arrays_zip("item", "users")))
            .groupBy(array_append("prefix", col("item")).alias("pattern"))
            .agg(F.sum("users").alias("users"))
        )
        level, n_patterns = counted(support_counts.filter(col("users") >= min_users))
        levels.append(level)
        if not n_patterns:
            break
    return reduce(DataFrame.union, levels)


def _generate_candidates(level: DataFrame, length: int) -> DataFrame:
    """Pair each frequent pattern with the items that frequently follow its suffix (all but its first item)."""
    extensions = level.groupBy(F.slice("pattern", 1, length - 1).alias("stem")).agg(
        collect_list(element_at("pattern", -1)).alias("item")
    )
    prefixes = level.select(
        col("pattern").alias("prefix"), F.slice("pattern", 2, length - 1).alias("stem")
    )
    return prefixes.join(extensions, "stem").select("prefix", "item")
