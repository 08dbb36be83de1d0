"""Test SimHash fingerprints, bit-sliced Hamming comparison and duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from basketry.llm.kernels.bit_slices import find_hamming_pairs
from basketry.llm.simhash import drop_near_duplicates, find_simhash_groups
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    documents,
    sort_rows,
    reference_shingles,
    generate_text,
    collect_sorted_rows,
)


def reference_fingerprint(text: str | None) -> int:
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in reference_shingles(text, 3)
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_duplicate_groups(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    group_ids = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (
            group_ids[a] != group_ids[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
        ):
            target_id, source_id = sorted((group_ids[a], group_ids[b]))
            group_ids = {
                doc_id: target_id if group_id == source_id else group_id
                for doc_id, group_id in group_ids.items()
            }
    return sort_rows(
        (doc_id, (fingerprints[doc_id] + 2**63) % 2**64 - 2**63, group_ids[doc_id])
        for doc_id, _ in rows
    )


def generate_near_duplicate_chain(count: int) -> list[tuple]:
    """Generate documents that each differ from the previous one by one word, so the first and last are dissimilar."""
    words = generate_text(1, 600).split()
    rng = random.Random(2)
    rows = []
    for doc_id in rng.sample(range(1000), count):
        words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_comparison_matches_popcount(radius):
    rng = np.random.default_rng(radius)
    flip_masks = np.uint64(1) << rng.choice(
        np.array([0, 1, 2, 17, 31, 32, 33, 40, 50, 62, 63], np.uint64), (300, 6)
    )
    fingerprints = np.bitwise_xor.reduce(
        flip_masks * rng.integers(0, 2, flip_masks.shape, np.uint64), axis=1
    ) ^ np.uint64(2**63 + 5)
    bucket_ends = np.repeat([1, 64, 66, 200, 300], [1, 63, 2, 134, 100])
    pairs = ((i, j) for i in range(300) for j in range(i + 1, bucket_ends[i]))
    expected = [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        sorted(zip(*find_hamming_pairs(fingerprints, bucket_ends, radius))) == expected
    )


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(2, 4096), (2, 4), (3, 16), (0, 1)]
)
def test_groups_match_brute_force_across_bucket_sizes(spark, radius, bucket_size):
    rows = [
        *generate_near_duplicate_chain(120),
        *EDGE_CASE_DOCUMENTS,
        *((2000 + seed, generate_text(seed % 20, 50)) for seed in range(60)),
    ]
    groups_df = find_simhash_groups(
        documents(spark, rows, clashing=True), 3, radius, bucket_size
    )
    assert collect_sorted_rows(groups_df) == reference_duplicate_groups(rows, radius)


def test_keeps_one_document_per_group_and_preserves_columns(spark, either_plan):
    rows = [
        *((doc_id, generate_text(1, 300)) for doc_id in range(5, 300)),
        (1, generate_text(2, 300)),
        (2, None),
        (3, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [*rows, (None, generate_text(1, 300)), (None, "alone")],
            clashing=True,
        )
    )
    assert deduplicated_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert collect_sorted_rows(
        deduplicated_df.select("doc_id", "component_id")
    ) == sort_rows((doc_id, "mine") for doc_id in (1, 2, 5, None, None))


def test_null_id_rows_are_grouped_by_fingerprint(spark):
    groups_df = find_simhash_groups(
        documents(spark, [(None, "a b c"), (4, "A B C"), (None, "other words here")])
    )
    assert collect_sorted_rows(groups_df.drop("fingerprint")) == sort_rows(
        [(None, 4), (4, 4), (None, None)]
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_bucket_size_too_small_to_split(spark):
    with pytest.raises(ValueError):
        find_simhash_groups(documents(spark, []), max_distance=3, bucket_size=7)
