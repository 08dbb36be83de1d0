"""Set containment join: match each basket (or user) to the patterns (rules, searches) whose items it fully contains.

To avoid a cross join, each pattern is indexed by one of its rarest items, its *anchor*, which serves as the key of an
equi-join with the exploded basket items. The 64 items most common in patterns are also encoded as a bitmask on both
sides, so a single bitwise AND resolves nearly every candidate pair.

Patterns are broadcast if their measured size allows. Otherwise those with a common anchor are broadcast and the rest
are shuffled; if even that subset is too large, all are shuffled. Any remaining broadcast budget goes to the patterns
whose anchors occur in the most baskets, since their candidate pairs grow as baskets times patterns. Most basket items
are not anchors, and a Bloom filter drops them before the shuffle. Join keys shared by many patterns or many baskets
are salted. When the items to check are known, a second Bloom filter also prunes the rest of each basket's item array.
"""

from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_intersect,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)

from basketry.functions.sets import Item, array_literal, is_in, item_bitmask, item_type
from basketry.plans.key_filter import KeyBloomFilter
from basketry.plans.lineage import (
    materialize_compact,
    materialize_table,
    run_with_metrics,
    with_column_no_pushdown,
)
from basketry.plans.sizing import (
    prepare_lookup,
    broadcast_if_small,
    fits_broadcast,
    get_max_partitions,
    total_bytes,
)

_MAX_COMMON_ITEMS = 256
_MAX_BITMASK_ITEMS = 64
_MAX_SALTS = 256
_HOLDERS_WORTH_A_SALT = 1_000
_MIN_BASKETS_FOR_BROADCAST = 512
# Checking the first item with a linear scan lets most rows skip the hash set that array_except builds.
_CONTAINS_UNMASKED_SQL = """size(_unmasked) = 0 OR array_contains(items, get(_unmasked, 0))
    AND (size(_unmasked) = 1 OR size(array_except(_unmasked, items)) = 0)"""


class _PatternSplit(NamedTuple):
    """Patterns split into those that are always broadcast and those that may need a shuffle join."""

    broadcast: DataFrame
    broadcast_size: int
    shuffled: DataFrame | None = None
    shuffles_common: bool = False


class PatternIndex:
    """Reusable pattern index for containment joins. ``required`` names the array column of distinct pattern items.

    ``tested`` names a column with one extra item per pattern, such as a rule's consequent. Set it only if callers look
    up nothing else in a basket's ``items``: joins may then prune those arrays, and omit the ``required`` column.
    """

    def __init__(self, patterns: DataFrame, required: str, tested: str | None = None):
        size_bytes = total_bytes(patterns)
        min_length = F.min(F.size(required))
        self.patterns, metrics = run_with_metrics(
            patterns, rows=F.count("*"), size=size_bytes, shortest=min_length
        )
        self.rows = metrics["rows"]
        self._size = metrics["size"]
        self._has_empty = metrics["shortest"] == 0
        self._required = required
        self._item_type = item_type(patterns, required)
        self._tested = tested

    @cached_property
    def common_items(self) -> list[Item]:
        """The items that occur in the most patterns, in descending order of frequency."""
        counts = (
            self.patterns.select(explode(self._required).alias("item"))
            .groupBy("item")
            .count()
        )
        return [
            row.item
            for row in counts.orderBy(desc("count"), "item").take(_MAX_COMMON_ITEMS)
        ]

    def lookup(self, only: Column | None = None) -> DataFrame:
        """Return the patterns as a lookup table for another join, optionally filtered by the ``only`` condition."""
        return (
            broadcast_if_small(self.patterns, self._size)
            if only is None
            else prepare_lookup(self.patterns.filter(only))
        )

    def join(
        self,
        baskets: DataFrame,
        key: str,
        condition: Column | None = None,
        outer: bool = False,
        stored: bool = False,
    ) -> DataFrame:
        """Join each basket to every pattern contained in its ``items``, returning one row per match.

        ``key`` identifies a basket, and the two sides must not share column names. ``condition`` is an extra join
        predicate. With ``outer``, every basket appears at least once and may have any number of null-pattern rows.
        Set ``stored`` if the baskets come directly from a table and can be rescanned without being materialized.
        """
        output_patterns = (
            self.patterns
            if self._tested is None
            else self.patterns.drop(self._required)
        )
        columns = baskets.columns + output_patterns.columns
        if self._filing.shuffled is not None:
            entry_count = F.sum(array_size("items"))
            if stored:
                metrics = baskets.agg(entry_count.alias("entries")).first()
            else:
                baskets, metrics = run_with_metrics(
                    baskets, materialize_compact, entries=entry_count
                )
        masked = self._with_mask(baskets, "items", "_held").drop("_masked")
        anchors = array_append("items", lit(None)) if self._has_empty else col("items")
        entries = masked.withColumn("_item", explode_outer(anchors))

        is_candidate = expr(
            f"_item {'<=>' if self._has_empty else '='} _anchor AND _needed & ~_held = 0"
        )
        is_match = (
            expr(_CONTAINS_UNMASKED_SQL)
            if condition is None
            else expr(_CONTAINS_UNMASKED_SQL) & condition
        )
        how = "left" if outer else "inner"
        if self._filing.shuffled is None:
            return entries.join(
                F.broadcast(self._filing.broadcast), is_candidate & is_match, how
            ).select(columns)
        broadcast_patterns, shuffle_entries, basket_counts = self._divide(
            entries.drop("items")
        )
        matches = entries.join(
            F.broadcast(broadcast_patterns), is_candidate & is_match, how
        )
        # Join the item arrays back after filtering, so each is shuffled once rather than with every exploded row.
        candidates = self._meet_by_shuffle(
            shuffle_entries, basket_counts, metrics["entries"] or 0, key, is_candidate
        )
        candidates = candidates.select(
            *(name for name in columns if name != "items"), "_unmasked"
        )
        return matches.select(columns).union(
            self._with_items(candidates, baskets, key).filter(is_match).select(columns)
        )

    def _with_items(
        self, candidates: DataFrame, baskets: DataFrame, key: str
    ) -> DataFrame:
        """Add each basket's ``items``, possibly pruned but always retaining its candidates' unmasked and tested ones."""
        if self._tested is None:
            return candidates.join(baskets.select(key, "items"), key)
        candidates = materialize_compact(candidates)
        lookup_key = xxhash64(key, col("_item").try_cast(item_type(baskets))).alias(
            "_question"
        )
        lookups = candidates.select(
            key, explode(array_append("_unmasked", col(self._tested))).alias("_item")
        )
        entries = baskets.select(key, explode("items").alias("_item")).select(
            key, "_item", lookup_key
        )
        entries = KeyBloomFilter(lookups.select(lookup_key), "_question").narrow(
            entries, "_question"
        )
        item_arrays = entries.groupBy(col(key).alias("_holder")).agg(
            collect_list("_item").alias("items")
        )
        joined = candidates.join(
            item_arrays, col(key).eqNullSafe(col("_holder")), "left"
        )
        return joined.withColumn("items", coalesce("items", array()))

    @cached_property
    def _filing(self) -> _PatternSplit:
        """The broadcast/shuffle split. An index too large to broadcast is materialized, as each join rescans it."""
        indexed = self._file_by_anchor(self._required)
        spark = self.patterns.sparkSession
        if fits_broadcast(spark, self._size):
            return _PatternSplit(indexed, self._size)
        indexed = materialize_table(indexed)
        is_hot = _is_null_or_in("_anchor", self.common_items)
        if fits_broadcast(
            spark,
            hot_bytes := indexed.filter(is_hot)
            .agg(total_bytes(self.patterns))
            .first()[0],
        ):
            return _PatternSplit(
                indexed.filter(is_hot), hot_bytes, indexed.filter(~is_hot)
            )
        return _PatternSplit(indexed.limit(0), 0, indexed, shuffles_common=True)

    @cached_property
    def _shuffled_anchors(self) -> tuple[DataFrame, KeyBloomFilter]:
        """The ``size`` in bytes of the shuffled patterns per anchor ``_item``, and a Bloom filter of those anchors."""
        by_anchor = self._filing.shuffled.groupBy(col("_anchor").alias("_item"))
        sizes = materialize_table(
            by_anchor.agg(total_bytes(self.patterns).alias("size"))
        )
        return sizes, KeyBloomFilter(sizes, "_item")

    def _divide(self, entries: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the patterns to broadcast, the entries left to shuffle, and the ``count`` of those per item."""
        sizes, anchor_filter = self._shuffled_anchors
        if not self._filing.shuffles_common:
            entries = entries.filter(~_is_null_or_in("_item", self.common_items))
        entries = anchor_filter.narrow(entries, "_item")
        counts = materialize_table(
            entries.dropna(subset="_item").groupBy("_item").count()
        )

        # Group items into tiers by log2 of their basket count, and broadcast the highest tiers that fit.
        frequent = counts.filter(col("count") >= _MIN_BASKETS_FOR_BROADCAST)
        tier = floor(log2("count"))
        size = total_bytes(frequent) + coalesce(F.sum("size"), lit(0))
        broadcast_tiers = []
        used_bytes = self._filing.broadcast_size
        for tier_id, tier_bytes in sorted(
            frequent.join(sizes, "_item", "left").groupBy(tier).agg(size).collect()
        )[::-1]:
            if fits_broadcast(entries.sparkSession, used_bytes + tier_bytes):
                broadcast_tiers = [*broadcast_tiers, tier_id]
                used_bytes = used_bytes + tier_bytes
        if not broadcast_tiers:
            return self._filing.broadcast, entries, counts
        items = F.broadcast(frequent.filter(tier.isin(broadcast_tiers)).select("_item"))
        hot_patterns = self._filing.shuffled.join(
            items.toDF("_anchor"), "_anchor", "left_semi"
        )
        broadcast_patterns = self._filing.broadcast.unionByName(hot_patterns)
        return (
            broadcast_patterns,
            entries.join(items, "_item", "left_anti"),
            counts.join(items, "_item", "left_anti"),
        )

    def _file_by_anchor(self, required: str) -> DataFrame:
        """Add the ``_anchor`` join key, the ``_needed`` bitmask, and the ``_unmasked`` items covered by neither."""
        common = array_literal(self.common_items, self._item_type)
        rarest_last = array_union(array_intersect(common, required), required)
        indexed = with_column_no_pushdown(
            self.patterns, "_anchor", try_element_at(rarest_last, lit(-1))
        )
        indexed = self._with_mask(indexed, required, "_needed")
        unmasked = array_except(required, array_append("_masked", col("_anchor")))
        return indexed.withColumn("_unmasked", unmasked).drop("_masked")

    def _with_mask(self, df: DataFrame, items_col: str, mask_col: str) -> DataFrame:
        """Add an item bitmask. Items are prefiltered in generated code, as the bit-setting lambda is interpreted."""
        mask_items = self.common_items[:_MAX_BITMASK_ITEMS]
        masked = with_column_no_pushdown(
            df,
            "_masked",
            array_intersect(array_literal(mask_items, self._item_type), items_col),
        )
        return masked.withColumn(
            mask_col, item_bitmask("_masked", mask_items, self._item_type)
        )

    def _meet_by_shuffle(
        self,
        entries: DataFrame,
        basket_counts: DataFrame,
        n_entries: int,
        key: str,
        join_condition: Column,
    ) -> DataFrame:
        """Shuffle-join entries to patterns, salting hot keys.

        An item counts as skewed if it alone would fill a task, so there are never more skewed items than tasks.
        """
        n_partitions = get_max_partitions(entries.sparkSession)
        skewed = basket_counts.filter(
            col("count") > max(n_entries / n_partitions, _HOLDERS_WORTH_A_SALT)
        )
        hot_keys = [item for item, _ in skewed.collect()] + (
            self.common_items if self._filing.shuffles_common else []
        )
        if not hot_keys and not self._filing.shuffles_common:
            return entries.join(self._filing.shuffled, join_condition)

        n_salts = min(n_partitions, _MAX_SALTS)
        max_salt = when(_is_null_or_in("_anchor", hot_keys), n_salts - 1).otherwise(0)
        patterns = self._filing.shuffled.withColumn(
            "_salt", explode(sequence(lit(0), max_salt))
        )
        entry_salt = when(
            _is_null_or_in("_item", hot_keys), pmod(F.hash(key), lit(n_salts))
        ).otherwise(0)
        return entries.join(patterns, join_condition & (entry_salt == col("_salt")))


class ItemsetCounter:
    """Counts the baskets that contain each given set of ``items``, with no minimum support."""

    def __init__(self, itemsets: DataFrame):
        itemsets_with_id = itemsets.select(monotonically_increasing_id(), "items")
        self._index = PatternIndex(
            itemsets_with_id.toDF("itemset_id", "itemset"), "itemset"
        )

    def count(self, baskets: DataFrame, key: str, **conditions: Column) -> DataFrame:
        """Return ``items`` and, per keyword, the number of containing baskets that meet its condition (possibly 0)."""
        aggregations = (
            count_if(condition).alias(name) for name, condition in conditions.items()
        )
        counts = self._index.join(baskets, key).groupBy("itemset_id").agg(*aggregations)
        all_itemsets = self._index.patterns.join(counts, "itemset_id", "left").fillna(0)
        return all_itemsets.select(col("itemset").alias("items"), *conditions)


def _is_null_or_in(column: str, items: list[Item]) -> Column:
    return col(column).isNull() | is_in(column, items)
