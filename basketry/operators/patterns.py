"""Specialized mining: top-k itemsets, itemsets containing a given item, drift detection and pattern summarization."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    arrays_overlap,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from basketry.functions.sets import Item, array_literal, item_type
from basketry.functions.thresholds import validate_positive, min_support_count
from basketry.operators.containment import ItemsetCounter
from basketry.operators.items import item_counts, filter_basket_items
from basketry.operators.itemsets import closed_itemsets, get_singleton_counts
from basketry.operators.mining import SearchSpace, frequent_itemsets
from basketry.operators.pairs import pair_counts
from basketry.plans.lineage import materialize, run_with_metrics
from basketry.plans.sizing import create_local_df


def top_k_itemsets(baskets: DataFrame, k: int) -> DataFrame:
    """Return ``position, items, freq`` for the ``k`` most frequent itemsets of two or more items.

    Ties go to the smaller itemset, so every itemset ranks after all its subsets. The result therefore uses only items
    from the top ``k`` pairs, and only the current top ``k`` itemsets need extending. No support threshold is required,
    and each pass extends at most about ``k`` itemsets, regardless of data density.
    """
    validate_positive("k", k)
    baskets = materialize(baskets.select("items"))
    search_space = SearchSpace(_get_top_pair_items(baskets, k))
    blocks = search_space.pack(baskets)

    sort_key = struct(
        -col("freq"), size("prefix"), sort_array("prefix").alias("items"), "freq"
    )
    is_pending = ~col("extended")
    candidates = search_space.extend(blocks, *search_space.guess(blocks, 2 * k)).filter(
        size("prefix") > 1
    )
    while True:
        top_itemsets, metrics = run_with_metrics(
            candidates.orderBy(sort_key).limit(k), open=count_if(is_pending)
        )
        if not metrics["open"]:
            break
        extensions = search_space.extend(
            blocks, top_itemsets.filter(is_pending), metrics["open"]
        )
        candidates = extensions.unionByName(
            top_itemsets.withColumn("extended", lit(True))
        )
    ranked = top_itemsets.agg(sort_array(collect_list(sort_key)).alias("top"))
    return ranked.select(posexplode("top").alias("position", "set")).select(
        "position", "set.items", "set.freq"
    )


def itemsets_with_item(
    baskets: DataFrame, item: Item, min_support: float, min_count: int = 1
) -> DataFrame:
    """Return frequent itemsets containing ``item``, with their ``share`` of its baskets. Mines only those baskets."""
    contains_item = array_contains("items", item)
    masked_baskets = baskets.dropna(subset="items").select(
        when(contains_item, col("items")).alias("items")
    )
    item_baskets, metrics = run_with_metrics(masked_baskets, total=count("*"))
    itemsets = frequent_itemsets(
        item_baskets,
        0,
        min_count=min_support_count(metrics["total"], min_support, min_count),
    )
    return itemsets.filter(contains_item).select(
        "items", "freq", (col("freq") / col("baskets")).alias("share")
    )


def itemset_drift(
    baskets: DataFrame, is_late: Column, min_support: float, key: str = "basket_id"
) -> DataFrame:
    """Return the itemsets that are frequent in the early or the late period, with exact counts for both.

    ``status`` is ``emerged``, ``faded`` or ``stable``, and ``growth`` is the ratio of late support to early support.
    Baskets for which ``is_late`` is null are excluded.
    """
    late = col("late")
    labelled_baskets = baskets.select(key, "items", is_late.alias("late")).dropna()
    labelled_baskets, period_sizes = run_with_metrics(
        labelled_baskets, early=count_if(~late), late=count_if(late)
    )
    itemsets = frequent_itemsets(labelled_baskets, min_support, by="late")
    mined_counts = itemsets.groupBy("items").agg(
        F.max(when(~late, col("freq"))).alias("early_freq"),
        F.max(when(late, col("freq"))).alias("late_freq"),
    )
    early_freq = col("early_freq")
    late_freq = col("late_freq")
    missing_freq_counter = ItemsetCounter(
        mined_counts.filter(early_freq.isNull() | late_freq.isNull())
    )
    counts = mined_counts.dropna().unionByName(
        missing_freq_counter.count(
            labelled_baskets, key, early_freq=~late, late_freq=late
        )
    )

    status = (
        when(
            early_freq < min_support_count(period_sizes["early"], min_support),
            "emerged",
        )
        .when(late_freq < min_support_count(period_sizes["late"], min_support), "faded")
        .otherwise("stable")
    )
    early_support = try_divide(early_freq, lit(period_sizes["early"]))
    late_support = try_divide(late_freq, lit(period_sizes["late"]))
    return counts.withColumns(
        {"status": status, "growth": try_divide(late_support, early_support)}
    )


def summarize_patterns(
    baskets: DataFrame, k: int, min_support: float, key: str = "basket_id"
) -> DataFrame:
    """Greedily select up to ``k`` closed itemsets that together best compress the baskets.

    An itemset of n items that is ``used`` in a basket replaces n entries with one, and ``saved`` is the total
    reduction. Each entry is covered only once, so variants of a selected itemset score low. Disjoint itemsets do not
    affect each other's scores, so each pass over the baskets selects all disjoint itemsets among the top candidates.
    """
    validate_positive("k", k)
    itemsets = frequent_itemsets(baskets, min_support)
    counter = ItemsetCounter(closed_itemsets(itemsets).filter(size("items") > 1))
    uncovered = filter_basket_items(
        baskets.select(key, "items"), get_singleton_counts(itemsets)
    )
    saved = (col("used") * (size("items") - 1)).alias("saved")

    selected = []
    while len(selected) < k:
        uncovered = materialize(uncovered)
        scored_itemsets = (
            counter.count(uncovered, key, used=lit(True))
            .filter(col("used") > 0)
            .select("*", saved)
        )
        batch = _select_top_disjoint_itemsets(
            materialize(scored_itemsets), k - len(selected)
        )
        if not batch:
            break
        selected += batch
        uncovered = _remove_itemsets(uncovered, [row["items"] for row in batch])

    schema = f"position int, items array<{item_type(baskets).simpleString()}>, used bigint, saved bigint"
    summary = create_local_df(
        baskets.sparkSession,
        [(position, *row) for position, row in enumerate(selected)],
        schema,
    )
    return summary.join(itemsets.select("items", "freq"), "items")


def _select_top_disjoint_itemsets(candidates: DataFrame, limit: int) -> list[Row]:
    """Greedily select up to ``limit`` disjoint itemsets, each saving at least half as much as the best one."""
    selected = []
    while len(selected) < limit and (
        top_candidate := candidates.orderBy(desc("saved"), "items").first()
    ):
        selected.append(top_candidate)
        is_disjoint = ~arrays_overlap(
            "items", array_literal(top_candidate["items"], item_type(candidates))
        )
        candidates = candidates.filter(
            is_disjoint & (2 * col("saved") >= selected[0].saved)
        )
    return selected


def _remove_itemsets(baskets: DataFrame, itemsets: list[list[Item]]) -> DataFrame:
    """Remove each of the disjoint ``itemsets`` from the baskets that contain all of its items."""
    literals = [array_literal(itemset, item_type(baskets)) for itemset in itemsets]
    contained_itemsets = [
        when(size(array_except(items, "items")) == 0, items).otherwise(array())
        for items in literals
    ]
    return baskets.withColumn(
        "items", array_except("items", concat(*contained_itemsets))
    )


def _get_top_pair_items(baskets: DataFrame, k: int) -> DataFrame:
    """Return the items of the ``k`` most frequent pairs, in the `frequent_items` schema.

    ``min_count`` is the count of the k-th pair. Pairs of the most frequent items give a lower bound for that count,
    and items below the bound are pruned because they cannot be in a top pair.
    """
    counts, item_metrics = run_with_metrics(item_counts(baskets), baskets=F.max("freq"))
    counts = counts.dropna(subset="item")

    def get_top_pairs(dictionary: DataFrame) -> tuple[DataFrame, int]:
        top_pairs = (
            pair_counts(baskets, dictionary)
            .orderBy(desc("together"), "item_a", "item_b")
            .limit(k)
        )
        top_pairs, pair_metrics = run_with_metrics(
            top_pairs, pairs=count("*"), least=F.min("together")
        )
        return top_pairs, pair_metrics["least"] if pair_metrics["pairs"] == k else 1

    _, min_count = get_top_pairs(
        counts.orderBy(desc("freq"), "item").limit(4 * math.isqrt(k) + 4)
    )
    pairs, min_count = get_top_pairs(counts.filter(col("freq") >= min_count))
    items = counts.join(
        pairs.select(explode(array("item_a", "item_b")).alias("item")),
        "item",
        "left_semi",
    )
    return items.withColumns(
        {
            "baskets": lit(item_metrics["baskets"] or 0).cast("bigint"),
            "min_count": lit(min_count),
        }
    )
