"""Near-duplicate basket detection without an all-pairs comparison.

Identical baskets are deduplicated first. Candidate pairs come from shared buckets, and every reported pair is verified.
``miss_rate`` is the false negative rate for a pair exactly at the threshold, and selects the bucketing strategy.

Above 0, buckets are MinHash LSH bands. Rows per band grow with the logarithm of the number of sets, which keeps random
collisions linear in that number; the number of bands is then chosen to meet the miss rate.
Nearly all buckets are singletons. They are identified from the band keys alone and excluded from all joins.

At 0, prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) gives exact results at superlinear cost.
With items in a fixed global order, rare ones first, two similar sets have their first shared item near the start of
both. Each set is assigned to one bucket per prefix item. A skewed bucket is split by the second shared item and then
by the third, for which the same property holds with the prefix extended by one item each time.
"""

import math
from collections.abc import Sequence
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from basketry.functions.sets import filter_elements_in
from basketry.kernels.minhash import (
    compute_band_keys,
    pack_keys_by_partition,
    shared_keys,
)
from basketry.operators.graph import connected_components
from basketry.operators.items import item_counts
from basketry.operators.pairs import add_side_suffix
from basketry.plans.key_filter import KeyBloomFilter
from basketry.plans.lanes import group_round_robin, choose_partition_count
from basketry.plans.lineage import (
    materialize,
    materialize_compact,
    materialize_table,
    run_with_metrics,
    with_column_no_pushdown,
)
from basketry.plans.sizing import broadcast_if_small, get_max_partitions, total_bytes

_CROWDED = 512
_MAX_DEPTH = 3
# Items are ordered in three tiers: those outside the most common 4,096, those outside the top 128, and the rest.
_TIER_SIZES = (4_096, 128)
_SIGNATURE_WORDS = 2
_KEYS_PER_PART = 1_000_000
# Assume that unrelated sets reach about this fraction of the similarity threshold by sharing popular items.
_SHARE_OF_THRESHOLD_BY_CHANCE = 0.3


def find_near_duplicate_pairs(
    baskets: DataFrame,
    min_similarity: float,
    min_size: int = 1,
    key: str = "basket_id",
    crowded: int = _CROWDED,
    miss_rate: float = 0.0,
) -> DataFrame:
    """Return ``basket_a < basket_b`` and the Jaccard ``similarity`` of every pair that meets the threshold.

    n copies of a basket produce n(n-1)/2 rows; `find_duplicate_groups` represents them in n rows.
    """
    sets, duplicates = _deduplicate_sets(baskets, min_size, key)
    pairs = _find_similar_sets(sets, min_similarity, min_size, crowded, miss_rate)
    for side in "ab":
        pairs = pairs.join(add_side_suffix(duplicates, side), f"id_{side}", "left")
    ids = [coalesce(f"member_{side}", f"id_{side}") for side in "ab"]
    near_pairs = pairs.select(
        least(*ids).alias("basket_a"), greatest(*ids).alias("basket_b"), "similarity"
    )
    exact_pairs = _pairs_in_tiles(duplicates.toDF("bucket", "crowd", "id"), [], crowded)
    return near_pairs.union(exact_pairs.select("id_a", "id_b", lit(1.0)))


def find_duplicate_groups(
    baskets: DataFrame,
    min_similarity: float,
    min_size: int = 1,
    key: str = "basket_id",
    miss_rate: float = 0.0,
) -> DataFrame:
    """Map each basket that has a near duplicate to its ``original``, the smallest key in its connected component."""
    sets, duplicates = _deduplicate_sets(baskets, min_size, key)
    pairs = _find_similar_sets(sets, min_similarity, min_size, _CROWDED, miss_rate)
    components = connected_components(
        pairs.select("id_a", "id_b").toDF("item_a", "item_b")
    )
    members = duplicates.join(components.withColumnRenamed("item", "id"), "id", "full")
    return members.select(
        coalesce("member", "id").alias(key), coalesce("label", "id").alias("original")
    )


def _deduplicate_sets(
    baskets: DataFrame, min_size: int, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct sets, each with its smallest key as ``id``, and ``id, copies, member`` for exact duplicates.

    Each set also gets a surrogate key, ``number``, close in value to those of adjacent rows. Only basket hashes are
    shuffled at first; the items themselves are shuffled only for hashes that occur more than once.
    """
    members = baskets.filter(size("items") >= max(min_size, 1))
    members = members.select(
        col(key).alias("member"), sort_array("items").alias("items")
    )
    members = materialize_compact(
        members.withColumn("number", monotonically_increasing_id())
    )
    members = members.withColumn("digest", xxhash64("items"))
    duplicate_filter = KeyBloomFilter(
        materialize_table(members.groupBy("digest").count().filter(col("count") > 1)),
        "digest",
    )
    unique = duplicate_filter.rest(members, "digest")
    candidates = duplicate_filter.narrow(members, "digest")

    min_ids = F.min("member").alias("id"), F.min("number").alias("number")
    grouped = materialize(
        candidates.groupBy("items").agg(*min_ids, F.count("*").alias("copies"))
    )
    duplicates = candidates.join(grouped.filter(col("copies") > 1), "items")
    sets = grouped.select("id", "number", "items").union(
        unique.select("member", "number", "items")
    )
    return sets, materialize(duplicates.select("id", "copies", "member"))


def _find_similar_sets(
    sets: DataFrame,
    min_similarity: float,
    min_size: int,
    crowded: int,
    miss_rate: float,
) -> DataFrame:
    if not 0 < min_similarity <= 1 or not 0 <= miss_rate < 1:
        raise ValueError(
            f"Need a similarity in (0, 1] and a miss rate in [0, 1), got {min_similarity} and {miss_rate}"
        )
    relaxed_threshold = min_similarity - 1e-9
    signature_cols = [
        f"signature{word_index}" for word_index in range(_SIGNATURE_WORDS)
    ]
    derived_cols = {
        "size": size("items"),
        "overlap": ceil(size("items") * relaxed_threshold).cast("int"),
    }
    derived_cols |= {
        name: _signature_word(word_index)
        for word_index, name in enumerate(signature_cols)
    }
    if miss_rate:
        collisions = _find_band_collisions(sets, relaxed_threshold, miss_rate)
        sets = materialize(
            KeyBloomFilter(collisions, "number")
            .narrow(sets, "number")
            .withColumns(derived_cols)
        )
        entries = _flag_skewed_buckets(collisions, crowded)[0].join(
            sets.drop("items"), "number"
        )
    else:
        sets = materialize(
            _sort_items_by_rarity(sets.drop("number")).withColumns(derived_cols)
        )
        entries = _buckets(
            sets,
            max(1, min(_MAX_DEPTH, math.ceil(min_size * relaxed_threshold))),
            crowded,
        )
    bucket_pairs = _pairs_in_tiles(entries, ["size", *signature_cols], crowded)

    # Each unshared item flips one signature bit, so the Hamming distance never exceeds the symmetric difference size.
    distance = sum(
        bit_count(col(f"{name}_a").bitwiseXOR(col(f"{name}_b")))
        for name in signature_cols
    )
    max_distance = (col("size_a") + col("size_b")) * (
        (1 - relaxed_threshold) / (1 + relaxed_threshold)
    )
    candidates = (
        bucket_pairs.filter(distance <= max_distance).select("id_a", "id_b").distinct()
    )
    for side in "ab":
        candidates = candidates.join(add_side_suffix(sets, side), f"id_{side}")
    with_overlap = with_column_no_pushdown(
        candidates, "shared", size(array_intersect("items_a", "items_b"))
    )
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return with_overlap.filter(similarity >= min_similarity).select(
        "id_a", "id_b", similarity.alias("similarity")
    )


def _sort_items_by_rarity(sets: DataFrame) -> DataFrame:
    ranking = item_counts(sets).dropna(subset="item").orderBy(desc("freq"), "item")
    common_items = [row.item for row in ranking.take(_TIER_SIZES[0])]
    for tier_size in _TIER_SIZES:
        sets = sets.withColumn(
            "last", filter_elements_in("items", common_items[:tier_size])
        )
        sets = sets.withColumn(
            "items", concat(array_except("items", "last"), "last")
        ).drop("last")
    return sets


def _signature_word(word_index: int) -> Column:
    """Compute one 64-bit word of a set's XOR signature, in which each item flips one bit of one word."""
    bit = f"if(pmod(xxhash64(item), {_SIGNATURE_WORDS}) = {word_index}, shiftleft(1L, hash(item)), 0L)"
    return expr(f"aggregate(items, 0L, (bits, item) -> bits ^ {bit})")


def _find_band_collisions(
    sets: DataFrame, similarity: float, miss_rate: float
) -> DataFrame:
    """Return ``bucket, number`` for every LSH band in which a set collides with another set."""
    n_sets = sets.count()
    rows_per_band = max(
        1,
        round(
            math.log(n_sets + 1) / -math.log(similarity * _SHARE_OF_THRESHOLD_BY_CHANCE)
        ),
    )
    n_bands = math.ceil(math.log(miss_rate) / math.log1p(-(similarity**rows_per_band)))
    n_partitions = choose_partition_count(
        sets.sparkSession, n_sets * n_bands, _KEYS_PER_PART
    )
    hashed = sets.select(
        "number", transform("items", lambda item: xxhash64(item))
    ).toDF("id", "hashes")
    packed_keys = hashed.mapInArrow(
        lambda batches: pack_keys_by_partition(
            compute_band_keys(batches, n_bands, rows_per_band, n_partitions),
            n_partitions,
        ),
        "part bigint, gaps binary, ids binary",
    )
    grouped = group_round_robin(packed_keys, [], ["part"], col("part"), n_partitions)
    return materialize_table(
        grouped.applyInArrow(shared_keys, "bucket bigint, id bigint").toDF(
            "bucket", "number"
        )
    )


def _flag_skewed_buckets(entries: DataFrame, crowded: int) -> tuple[DataFrame, bool]:
    """Add the bucket size as ``crowd`` where it exceeds ``crowded``, and return whether any bucket does."""
    skewed = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("crowd"))
        .filter(col("crowd") > crowded)
    )
    skewed, metrics = run_with_metrics(skewed, size=total_bytes(skewed))
    return (
        entries.join(broadcast_if_small(skewed, metrics["size"]), "bucket", "left"),
        metrics["size"] > 0,
    )


def _buckets(sets: DataFrame, max_depth: int, crowded: int) -> DataFrame:
    """Return one row per set and prefix ``bucket``. Buckets still skewed at ``max_depth`` have a size in ``crowd``."""

    def split_buckets(parents: DataFrame, depth: int) -> DataFrame:
        prefix = F.slice(
            "items", col("used") + 1, col("size") - col("overlap") + depth - col("used")
        )
        children = parents.select(*parents.drop("items").columns, posexplode(prefix))
        return children.withColumns(
            {"bucket": xxhash64("bucket", "col"), "used": col("used") + col("pos") + 1}
        )

    # Group set sizes into power-of-two classes; each pair is compared in the class of its smaller set.
    size_classes = sequence(floor(log2("overlap")), floor(log2("size")))
    parents = sets.withColumn("bucket", explode(size_classes)).withColumn(
        "used", lit(0)
    )
    finalized = []
    for depth in count(1):
        entries, has_skew = _flag_skewed_buckets(
            split_buckets(parents, depth).drop("pos", "col"), crowded
        )
        if depth == max_depth or not has_skew:
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(entries.filter(col("crowd").isNull()))
        parents = materialize(
            entries.dropna(subset="crowd").select("id", "bucket", "used")
        ).join(sets, "id")


def _pairs_in_tiles(
    entries: DataFrame, carried: Sequence[str], tile_size: int
) -> DataFrame:
    """Self-join each bucket into pairs with ``id_a < id_b``, splitting skewed buckets into separately joined tiles."""
    n_tiles = coalesce(ceil(col("crowd") / tile_size), lit(1))
    tiled = entries.withColumn("own", pmod(xxhash64("id"), n_tiles))
    tiled = tiled.withColumn("other", explode(sequence(lit(0), n_tiles - 1)))
    join_keys = ["bucket", "tile_a", "tile_b"]
    n_partitions = get_max_partitions(entries.sparkSession)
    left, right = (
        tiled.select("bucket", *tile_cols, "id", *carried)
        .toDF(*join_keys, *(f"{name}_{side}" for name in ("id", *carried)))
        .repartition(n_partitions, *join_keys)
        for side, tile_cols in (("a", ("own", "other")), ("b", ("other", "own")))
    )
    return left.join(right.hint("merge"), join_keys).filter(col("id_a") < col("id_b"))
