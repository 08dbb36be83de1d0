"""Exact frequent itemset mining by distributed counting.

Sharding baskets by item, as parallel FP-growth does, causes skew: all baskets with a popular item land in one task.
This module partitions the baskets independently of their items and replicates the candidates to each logical
partition, or lane (count distribution; Agrawal and Shafer, 1996):

1. One scan counts the items.
2. A second scan packs the frequent items into bitmaps, about one bit per basket and item.
3. A sample of the lanes generates candidate itemsets.
4. Every lane counts every one-item extension of every candidate, and Spark sums the partial counts.
5. Frequent itemsets that were not candidates are still pending extension, so step 4 repeats until none remain.

Candidate generation only reduces the number of passes, usually to one. Step 5 makes the result exact for any
candidates. Dense baskets have more frequent itemsets than the per-task candidate limit, so in that case step 3 also
repeats, with the pending itemsets distributed across many tasks.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from basketry.functions.thresholds import DEFAULT_MIN_SUPPORT, validate_positive
from basketry.kernels.bitmaps import (
    GROUP_METADATA_COLUMNS,
    count_extensions,
    pack_blocks,
    generate_candidate_prefixes,
)
from basketry.operators.items import frequent_items, map_kept_items
from basketry.plans.lanes import apply_in_lanes, group_round_robin, choose_shard_count
from basketry.plans.lineage import counted, materialize, run_with_metrics
from basketry.plans.sizing import broadcast_if_small, get_task_slots, total_bytes

# Persisted blocks also include items above this fraction of the minimum support, as they may become frequent later.
WATCH_FROM_SHARE_OF_SUPPORT = 0.5

_LANE_BITS = 64 << 20
_BASKETS_WORTH_A_LANE = 16_384
_SCOUT_LANES = 8
_GUESSES_PER_SCOUT = 100_000
_OPEN_SETS_PER_SCOUT = 8_192
_GROUPS_WORTH_SORTING = 100
# Spreads blocks across lanes: a task's first block uses its partition ID, and later blocks step by a large prime.
_TURN = "spark_partition_id() + 1000003 * (monotonically_increasing_id() % 4294967296)"


def frequent_itemsets(
    baskets: DataFrame,
    min_support: float = DEFAULT_MIN_SUPPORT,
    *,
    min_count: int = 1,
    max_size: int | None = None,
    by: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``items, freq, baskets`` for itemsets in at least ``max(min_count, ceil(min_support * baskets))`` baskets.

    With ``by``, each non-null value of that column is mined independently within the same passes. ``num_partitions``
    sets the minimum number of lanes per group, overriding the default of one per core. The baskets are scanned twice,
    so materialize them first if they are expensive to compute.
    """
    validate_positive("max_size", max_size)
    validate_positive("num_partitions", num_partitions)
    dictionary = frequent_items(baskets, min_support, min_count, [by] if by else [])
    search_space = SearchSpace(dictionary, by, num_partitions)
    return search_space.frequent_sets(search_space.pack(baskets), max_size)


def pack_baskets(
    baskets: DataFrame, dictionary: DataFrame, by: str | None = None, turn: int = 0
) -> DataFrame:
    """Pack the baskets of each input partition into bitmap blocks over the dictionary's items.

    Each block is a self-contained row, so blocks can be persisted and blocks from several inputs can be mined together.
    A block's ``turn`` determines its lane and is nondeterministic until the blocks are written. When packing many small
    inputs, give each a different starting ``turn`` to avoid skew toward the first lanes.
    """
    keyed_baskets = baskets.select(_group_column(by), "items")
    group_type, items_type = (dtype for _, dtype in keyed_baskets.dtypes)
    schema = (
        f"group {group_type}, n_baskets bigint, items {items_type}, bits array<bigint>"
    )
    return map_kept_items(keyed_baskets, dictionary, pack_blocks, schema).withColumn(
        "turn", expr(_TURN) + turn
    )


class SearchSpace:
    """Generates and counts candidate itemsets over a dictionary of `frequent_items`.

    A group's ``alphabet`` lists its frequent items in ascending order of frequency. It fits in one row because its
    length is at most the mean basket length divided by the support, regardless of the number of baskets.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        by: str | None = None,
        num_partitions: int | None = None,
    ):
        alphabet = sort_array(collect_list(struct("freq", "item")))["item"]
        groups = dictionary.groupBy(_group_column(by), "baskets", "min_count").agg(
            alphabet.alias("alphabet")
        )
        lanes_for_memory = ceil(col("baskets") * size("alphabet") / _LANE_BITS)
        lanes_for_parallelism = least(
            ceil(col("baskets") / _BASKETS_WORTH_A_LANE),
            lit(get_task_slots(groups.sparkSession)),
        )
        n_lanes = greatest(
            lanes_for_memory,
            lit(num_partitions) if num_partitions else lanes_for_parallelism,
        )
        groups = groups.withColumn("lanes", n_lanes.cast("int"))

        self._by = by
        self._groups, metrics = run_with_metrics(
            groups,
            groups=count("*"),
            lanes=F.sum("lanes"),
            items=F.max(size("alphabet")),
            size=total_bytes(groups),
        )
        self._n_groups = metrics["groups"]
        self._n_lanes = metrics["lanes"] or 1
        self._n_items = metrics["items"] or 0
        self._size = metrics["size"]
        self._roots = self._groups.select(
            F.slice("alphabet", 1, 0).alias("prefix"), *GROUP_METADATA_COLUMNS
        )
        self._prefix_schema = ", ".join(
            f"{name} {dtype}" for name, dtype in self._roots.dtypes
        )

    def items(self) -> DataFrame:
        """Return the items that are frequent in any group."""
        items = self._groups.select(explode("alphabet").alias("item"))
        return items.distinct() if self._by else items

    def pack(self, baskets: DataFrame) -> DataFrame:
        """Pack the baskets into materialized blocks. With many groups, sort by group first to avoid tiny blocks."""
        if self._n_groups > _GROUPS_WORTH_SORTING:
            baskets = baskets.sortWithinPartitions(self._by)
        return materialize(pack_baskets(baskets, self.items(), self._by))

    def frequent_sets(
        self,
        blocks: DataFrame,
        max_size: int | None = None,
        guesses: int = _GUESSES_PER_SCOUT,
    ) -> DataFrame:
        """Mine frequent itemsets from `pack_baskets` blocks. ``guesses`` limits the candidate prefixes per task."""
        is_pending = ~col("extended") & (
            lit(True) if max_size is None else size("prefix") < max_size
        )
        prefixes, n_prefixes = self.guess(blocks, guesses, max_size)
        pass_results = []
        while n_prefixes or not pass_results:
            extensions, metrics = run_with_metrics(
                self.extend(blocks, prefixes, n_prefixes), open=count_if(is_pending)
            )
            pass_results.append(extensions)
            hit_candidate_limit = n_prefixes >= guesses
            prefixes = extensions.filter(is_pending)
            n_prefixes = metrics["open"]
            if n_prefixes and hit_candidate_limit:
                prefixes, n_prefixes = self._guess_below(
                    blocks, prefixes, n_prefixes, guesses, max_size
                )
        group_columns = [col("group").alias(self._by)] if self._by else []
        return reduce(DataFrame.union, pass_results).select(
            *group_columns, sort_array("prefix").alias("items"), "freq", "baskets"
        )

    def as_prefixes(self, sets: DataFrame) -> DataFrame:
        """Add the group metadata that `extend` expects to a stored ``prefix`` column. Requires at most one group."""
        group_metadata = self._roots.select(struct(*GROUP_METADATA_COLUMNS)).scalar()
        return sets.select("prefix", group_metadata.alias("facts")).select(
            "prefix", "facts.*"
        )

    def guess(
        self,
        blocks: DataFrame,
        max_candidates: int = _GUESSES_PER_SCOUT,
        max_size: int | None = None,
    ) -> tuple[DataFrame, int]:
        """Return candidate prefixes to extend and their count. Empty and single-item prefixes always qualify.

        Candidates depend on the order in which blocks arrive. They are materialized so that every lane receives the
        same candidates even if an executor is lost.
        """
        if max_size == 1:
            return self._roots, self._n_groups
        max_length = max_size and max_size - 1
        sampled_blocks = self._in_lanes(blocks).filter(col("lane") < _SCOUT_LANES)
        candidates = group_round_robin(
            sampled_blocks, ["group"], ["lane"], col("lane"), self._n_lanes
        ).applyInArrow(
            lambda lane: generate_candidate_prefixes(lane, max_candidates, max_length),
            self._prefix_schema,
        )
        singletons = self._groups.withColumn("item", explode("alphabet")).select(
            array("item"), *GROUP_METADATA_COLUMNS
        )
        return counted(candidates.union(singletons).union(self._roots).distinct())

    def extend(
        self, blocks: DataFrame, prefixes: DataFrame, n_prefixes: int
    ) -> DataFrame:
        """Return the frequent one-item extensions of ``prefixes`` as new prefixes with their ``freq``.

        ``extended`` is true if the new itemset was itself one of the input prefixes.
        """
        if self._by and choose_shard_count(n_prefixes, self._n_items) > 1:
            n_prefixes = (
                prefixes.groupBy("group").count().agg(F.max("count")).first()[0]
            )
        partial_counts = apply_in_lanes(
            self._in_lanes(blocks),
            prefixes.select("prefix", *GROUP_METADATA_COLUMNS),
            count_extensions,
            f"{self._prefix_schema}, item {dict(prefixes.dtypes)['prefix']}, freq array<bigint>",
            lanes=self._n_lanes,
            shards=choose_shard_count(n_prefixes, self._n_items),
            by=["group"],
        )
        # Append a sentinel row with a null item to represent the prefix itself.
        exploded_counts = partial_counts.selectExpr(
            "prefix",
            *GROUP_METADATA_COLUMNS,
            "inline(array_append(arrays_zip(item, freq), NULL))",
        )
        return (
            exploded_counts.groupBy(
                expr("if(item IS NULL, prefix, array_append(prefix, item)) AS prefix"),
                *GROUP_METADATA_COLUMNS,
            )
            .agg(expr("sum(freq) AS freq"), expr("bool_or(item IS NULL) AS extended"))
            .filter("freq >= min_count")
        )

    def _guess_below(
        self,
        blocks: DataFrame,
        prefixes: DataFrame,
        n_prefixes: int,
        max_candidates: int,
        max_size: int | None,
    ) -> tuple[DataFrame, int]:
        """Generate candidates from pending prefixes. Their extensions are all uncounted, so no itemset repeats."""
        max_length = max_size and max_size - 1
        candidates = apply_in_lanes(
            self._in_lanes(blocks).filter(col("lane") < _SCOUT_LANES),
            prefixes.select(
                "prefix", "group", least("lanes", lit(_SCOUT_LANES)).alias("lanes")
            ),
            lambda lane, shard: generate_candidate_prefixes(
                lane, max_candidates, max_length, shard
            ),
            self._prefix_schema,
            lanes=min(self._n_lanes, self._n_groups * _SCOUT_LANES),
            shards=math.ceil(n_prefixes / _OPEN_SETS_PER_SCOUT),
            by=["group"],
        )
        return counted(
            candidates.union(
                prefixes.select("prefix", *GROUP_METADATA_COLUMNS)
            ).distinct()
        )

    def _in_lanes(self, blocks: DataFrame) -> DataFrame:
        blocks = blocks.join(broadcast_if_small(self._groups, self._size), "group")
        return blocks.withColumn("lane", expr("int(turn % lanes)"))


def _group_column(by: str | None) -> Column:
    return (col(by) if by else lit(True)).alias("group")
