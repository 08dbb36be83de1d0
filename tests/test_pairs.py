"""Tests for pair co-occurrence counts and near-duplicate detection against brute-force references."""

import random
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from basketry.kernels import minhash, sparse
from basketry.operators import duplicates
from basketry.operators.duplicates import (
    find_duplicate_groups,
    find_near_duplicate_pairs,
)
from basketry.operators.pairs import build_item_links, substitute_items
from tests.plain import (
    reference_components,
    make_items_df,
    random_baskets,
    collect_sorted_rows,
    count_subsets,
)


@pytest.mark.usefixtures("either_plan")
def test_item_links_match_brute_force(spark):
    baskets = [*random_baskets(11, 300, 200, 15), list(range(200))]
    counts = count_subsets(baskets, 2)
    assert collect_sorted_rows(
        build_item_links(make_items_df(spark, [*baskets, None]), 0.005, 3)
    ) == sorted(
        (*pair, pair_count, counts[pair[:1]] + counts[pair[1:]] - pair_count)
        for pair, pair_count in counts.items()
        if len(pair) == 2 and pair_count >= 3
    )


def test_partial_pair_counts_sum_to_totals_across_chunks(monkeypatch):
    monkeypatch.setattr(sparse, "_ENTRIES_PER_CHUNK", 100)
    monkeypatch.setattr(sparse, "_PAIRS_PER_BATCH", 20)
    baskets = [sorted(basket) for basket in random_baskets(12, 100, 60, 10)]
    remaining = {
        pair: count
        for pair, count in count_subsets(baskets, 2).items()
        if len(pair) == 2
    }
    for batch in sparse.count_pairs(iter(pa.table({"items": baskets}).to_batches(7))):
        for row in batch.to_pylist():
            for item_b, pair_count in zip(row["item_b"], row["together"]):
                remaining[row["item_a"], item_b] -= pair_count
    assert set(remaining.values()) == {0}


@pytest.mark.parametrize("name", [int, str])
def test_incremental_pair_counts_are_exact_and_emit_each_pair_once(monkeypatch, name):
    monkeypatch.setattr(sparse, "_PAIRS_AT_ONCE", 20)
    baskets = [
        sorted(map(name, basket))
        for basket in [*[[]] * 8, *random_baskets(12, 100, 60, 10), range(60)]
    ]
    vocabulary = [name(item) for item in range(70, -1, -2)]
    batches = sparse.count_pairs_among(
        iter(pa.table({"items": [*baskets, *[None] * 14]}).to_batches(7)), vocabulary
    )
    rows = [row.values() for batch in batches for row in batch.to_pylist()]
    actual = [
        ((a, b), pair_count)
        for a, neighbours, counts in rows
        for b, pair_count in zip(neighbours, counts)
    ]
    expected = count_subsets([set(basket) & set(vocabulary) for basket in baskets], 2)
    assert actual == sorted(
        (pair, pair_count) for pair, pair_count in expected.items() if len(pair) == 2
    )


def test_pair_counting_peak_memory_does_not_grow_with_basket_count():
    batch = pa.record_batch({"items": [list(range(30))] * 2_000})
    peak_bytes = []
    for num_batches in (1, 30):
        tracemalloc.start()
        (counts,) = sparse.count_pairs_among(
            iter([batch] * num_batches), list(range(30))
        )
        peak_bytes.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert np.array_equal(counts["together"].values, [2_000 * num_batches] * 435)
    assert peak_bytes[1] <= 1.5 * peak_bytes[0]


def test_substitutes_include_pairs_with_no_cooccurrence_or_at_threshold(spark):
    baskets = [[1, 3]] * 2 + [[1]] * 3 + [[2, 3]] * 3 + [[2]] * 2
    assert collect_sorted_rows(
        substitute_items(make_items_df(spark, baskets), 0.1, 80)
    ) == [(1, 2, 5, 5, 0, 0.0), (1, 3, 5, 5, 2, 0.8)]


@pytest.mark.usefixtures("no_gathered_baskets")
def test_substitutes_use_incremental_pair_counts_even_without_cooccurrences(spark):
    baskets_df = make_items_df(spark, [[1], [1, 7], [2], [2]], item_type="int")
    assert collect_sorted_rows(substitute_items(baskets_df, 0.5, 80)) == [
        (1, 2, 2, 2, 0, 0.0)
    ]


def make_similar_baskets():
    """Generate groups of similar baskets over few items to force large buckets, plus many duplicates of one basket."""
    rng, baskets = random.Random(13), []
    for _ in range(25):
        base_basket = rng.sample(range(45), rng.randint(6, 36))
        for _ in range(3):
            baskets.append(
                list(
                    set(
                        base_basket[rng.randint(0, 3) :]
                        + rng.sample(range(45), rng.randint(0, 2))
                    )
                )
            )
    return baskets + [baskets[0][::-1]] * 30 + [[], None]


def expected_similar_pairs(baskets, threshold, min_size):
    item_sets = {
        basket_id: set(items)
        for basket_id, items in enumerate(baskets)
        if items and len(items) >= min_size
    }
    pairs = (
        (a, b, len(item_sets[a] & item_sets[b]) / len(item_sets[a] | item_sets[b]))
        for a, b in combinations(item_sets, 2)
    )
    return [pair for pair in pairs if pair[2] >= threshold]


@pytest.mark.parametrize(
    ("threshold", "min_size", "crowded"), [(0.8, 8, 512), (0.8, 8, 4), (0.5, 1, 4)]
)
def test_near_duplicates_are_exact_regardless_of_bucket_splitting(
    spark, threshold, min_size, crowded
):
    baskets = make_similar_baskets()
    pairs_df = find_near_duplicate_pairs(
        make_items_df(spark, baskets), threshold, min_size, crowded=crowded
    )
    assert collect_sorted_rows(pairs_df) == expected_similar_pairs(
        baskets, threshold, min_size
    )


@pytest.mark.parametrize(("threshold", "crowded"), [(0.8, 512), (0.5, 2), (1.0, 512)])
def test_lsh_has_no_false_positives_and_high_recall(spark, threshold, crowded):
    baskets = make_similar_baskets()
    actual = collect_sorted_rows(
        find_near_duplicate_pairs(
            make_items_df(spark, baskets), threshold, 8, crowded=crowded, miss_rate=0.01
        )
    )
    expected = expected_similar_pairs(baskets, threshold, 8)
    false_negatives = set(expected) - set(actual)
    assert len(actual) == len(expected) - len(false_negatives) and all(
        pair[2] < 1 for pair in false_negatives
    )
    assert len(false_negatives) <= 0.05 * sum(pair[2] < 1 for pair in expected)


def test_lsh_candidate_pairs_scale_linearly_with_basket_count(spark, monkeypatch):
    candidate_counts = []
    original_bucket_join = duplicates._pairs_in_tiles

    def bucket_join_spy(entries, carried, tile_size):
        pairs_df = original_bucket_join(entries, carried, tile_size)
        candidate_counts.extend([pairs_df.count()] if carried else [])
        return pairs_df

    monkeypatch.setattr(duplicates, "_pairs_in_tiles", bucket_join_spy)
    for num_baskets in (3_000, 12_000):
        find_near_duplicate_pairs(
            make_items_df(spark, random_baskets(num_baskets, num_baskets, 300, 60)),
            0.8,
            20,
            miss_rate=0.01,
        )
    assert 0 < candidate_counts[1] <= 5 * candidate_counts[0]


def test_duplicates_map_to_smallest_id_in_group(spark):
    baskets = make_similar_baskets()
    expected = reference_components(expected_similar_pairs(baskets, 0.8, 8))
    assert collect_sorted_rows(
        find_duplicate_groups(make_items_df(spark, baskets), 0.8, 8)
    ) == sorted(expected.items())


@pytest.fixture
def joined_ids(monkeypatch):
    """Record the IDs of the item sets passed to the bucket join."""
    ids = set()
    original_bucket_join = duplicates._pairs_in_tiles

    def bucket_join_spy(entries, carried, tile_size):
        ids.update(row.id for row in entries.collect() if carried)
        return original_bucket_join(entries, carried, tile_size)

    monkeypatch.setattr(duplicates, "_pairs_in_tiles", bucket_join_spy)
    return ids


def make_disjoint_baskets(num_baskets):
    return [
        list(range(30 * basket_id, 30 * basket_id + 30))
        for basket_id in range(num_baskets)
    ]


def test_grouping_excludes_baskets_without_bucket_collisions_from_join(
    spark, joined_ids
):
    baskets_df = make_items_df(spark, [*make_disjoint_baskets(200), list(range(29))])
    assert collect_sorted_rows(
        find_duplicate_groups(baskets_df, 0.8, miss_rate=0.01)
    ) == [(0, 0), (200, 0)]
    assert joined_ids == {0, 200}


def test_skewed_bucket_is_split_across_partitions_without_losing_members():
    keys = [
        [-1, 1_000 + basket_id, 5_000 + basket_id % 599, 9_000 + basket_id // 4]
        for basket_id in range(600)
    ]
    batches = pa.table({"id": range(600), "buckets": keys}).to_batches(23)
    packed_keys = pa.Table.from_batches(
        minhash.pack_keys_by_partition(iter(batches), 8)
    )
    partitions = [
        minhash.shared_keys(
            packed_keys.filter(np.equal(packed_keys["part"], partition))
        ).to_pylist()
        for partition in range(8)
    ]
    shared_buckets = {-1, 5_000, *range(9_000, 9_150)}
    expected = sorted(
        (bucket, basket_id)
        for basket_id, buckets in enumerate(keys)
        for bucket in buckets
        if bucket in shared_buckets
    )
    assert (
        sorted(
            (row["bucket"], row["id"]) for partition in partitions for row in partition
        )
        == expected
    )
    assert (
        max(sum(row["bucket"] == -1 for row in partition) for partition in partitions)
        < 300
    )


def test_pairs_include_exact_duplicates_that_skip_bucket_join(spark, joined_ids):
    baskets = [*make_disjoint_baskets(200), list(range(29)), *make_disjoint_baskets(2)]
    pairs_df = find_near_duplicate_pairs(
        make_items_df(spark, baskets), 0.8, miss_rate=0.01
    )
    assert collect_sorted_rows(pairs_df) == expected_similar_pairs(baskets, 0.8, 1)
    assert joined_ids == {0, 200}


def test_only_candidate_duplicates_are_grouped_by_items(spark, monkeypatch):
    row_counts = []
    original_materialize = duplicates.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(duplicates, "materialize", materialize_spy)
    baskets = [*make_disjoint_baskets(200), list(range(29)), *make_disjoint_baskets(2)]
    pairs_df = find_near_duplicate_pairs(
        make_items_df(spark, baskets), 0.8, miss_rate=0.01
    )
    assert collect_sorted_rows(pairs_df) == expected_similar_pairs(baskets, 0.8, 1)
    assert 0 < max(row_counts) < 20


@pytest.mark.usefixtures("either_plan")
def test_near_duplicates_support_string_ids(spark):
    baskets_df = make_items_df(
        spark, [*make_disjoint_baskets(3), list(range(29)), list(range(30))]
    )
    pairs_df = find_near_duplicate_pairs(
        baskets_df.selectExpr("string(basket_id) AS basket_id", "items"),
        0.8,
        miss_rate=0.01,
    )
    assert collect_sorted_rows(pairs_df) == [
        ("0", "3", 29 / 30),
        ("0", "4", 1.0),
        ("3", "4", 29 / 30),
    ]


@pytest.mark.parametrize("parts", [10, 1_000])
def test_band_key_and_id_compress_to_under_six_bytes(parts):
    hashes = np.random.default_rng(14).integers(1 << 62, size=(10_000, 5)).tolist()
    keys = minhash.compute_band_keys(
        iter([pa.record_batch({"id": range(10_000), "hashes": hashes})]), 50, 2, parts
    )
    (packed_keys,) = minhash.pack_keys_by_partition(keys, parts)
    assert len(pa.compress(packed_keys.serialize(), "lz4")) < 6 * 50 * 10_000
