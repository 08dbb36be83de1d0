"""Itemset support counting with bitmaps.

A *block* stores a batch of baskets as one bitmap per item. The baskets that contain an itemset are the bitwise AND
of its items' bitmaps, which processes 64 baskets per instruction.

A *prefix* is an itemset ordered from its least to its most frequent item. It is extended only with more frequent
items, so every itemset is generated from exactly one prefix.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.arrays import (
    encode,
    encode_lists,
    list_column,
    group_indices_by_code,
    dictionary_encode_sorted,
)

# Metadata attached to every block and prefix: group key, basket count, minimum support count and shard count.
GROUP_METADATA_COLUMNS = ("group", "baskets", "min_count", "lanes")

_BASKETS_PER_BLOCK = 16_384
_SAMPLE_WORDS = 1_024
_SAMPLE_SUPPORT_FACTOR = 0.98
_SAMPLE_MIN_COUNT = 8


def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ``group, items`` rows into ``group, n_baskets, items, bits`` blocks, skipping rows with nulls."""
    for non_null_batch in map(pc.drop_null, batches):
        for start in range(0, non_null_batch.num_rows, _BASKETS_PER_BLOCK):
            batch = non_null_batch.slice(start, _BASKETS_PER_BLOCK)
            groups, group_codes = dictionary_encode_sorted(batch["group"])
            rows_by_group = group_indices_by_code(group_codes, len(groups))
            items, bits = zip(
                *(_pack_bitmaps(batch["items"].take(rows)) for rows in rows_by_group)
            )
            yield pa.record_batch(
                {
                    "group": groups,
                    "n_baskets": pa.array(map(len, rows_by_group), pa.int64()),
                    "items": pa.array(items, pa.list_(items[0].type)),
                    "bits": pa.array(bits, pa.list_(pa.int64())),
                }
            )


def generate_candidate_prefixes(
    blocks: pa.Table,
    max_candidates: int,
    max_length: int | None,
    seed_prefixes: pa.Table | None = None,
) -> pa.Table:
    """Estimate the globally frequent prefixes from a sample of this shard, most frequent first.

    The search starts from each ``prefix`` in ``seed_prefixes``, or from the empty prefix by default.
    """
    alphabet, bitmaps = _unpack_bitmaps(blocks)
    sample = np.ascontiguousarray(bitmaps[:, :: -(-bitmaps.shape[1] // _SAMPLE_WORDS)])
    sample_size = (
        pc.sum(blocks["n_baskets"]).as_py() * sample.shape[1] / bitmaps.shape[1]
    )
    total_baskets = blocks["baskets"][0].as_py()
    min_count = blocks["min_count"][0].as_py()
    threshold = max(
        _SAMPLE_SUPPORT_FACTOR * min_count * sample_size / total_baskets,
        min(min_count, _SAMPLE_MIN_COUNT),
    )

    seeds = (
        [()]
        if seed_prefixes is None
        else [
            tuple(row.tolist())
            for row in encode_lists(seed_prefixes["prefix"], alphabet)
        ]
    )
    candidates = []
    heap = sorted((-total_baskets, len(seed), seed) for seed in seeds)
    while heap and len(candidates) < max_candidates:
        _, length, prefix = heapq.heappop(heap)
        candidates.append(prefix)
        if length != max_length:
            codes, counts = _find_frequent_extensions(sample, list(prefix), threshold)
            for code, count in zip(codes.tolist(), counts.tolist()):
                heapq.heappush(heap, (-count, length + 1, (*prefix, code)))
    metadata = {
        name: pa.repeat(blocks[name][0], len(candidates))
        for name in GROUP_METADATA_COLUMNS
    }
    return pa.table({"prefix": list_column(candidates, alphabet), **metadata})


def count_extensions(blocks: pa.Table, prefixes: pa.Table) -> pa.Table:
    """Return the extension items of each prefix and their support counts in this shard.

    An extension is pruned if it would be infrequent even if every basket in the other shards contained it.
    """
    alphabet, bitmaps = _unpack_bitmaps(blocks)
    other_shard_baskets = (
        blocks["baskets"][0].as_py() - pc.sum(blocks["n_baskets"]).as_py()
    )
    local_min_count = max(1, blocks["min_count"][0].as_py() - other_shard_baskets)
    codes, counts = zip(
        *(
            _find_frequent_extensions(bitmaps, row, local_min_count)
            for row in encode_lists(prefixes["prefix"], alphabet)
        )
    )
    return pa.table(
        {
            "prefix": prefixes["prefix"].cast(pa.list_(alphabet.type)),
            **{name: prefixes[name] for name in GROUP_METADATA_COLUMNS},
            "item": list_column(codes, alphabet),
            "freq": list_column(counts),
        }
    )


def _pack_bitmaps(baskets: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    items, codes = dictionary_encode_sorted(pc.list_flatten(baskets))
    rows = pc.list_parent_indices(baskets).to_numpy()
    bits = np.zeros((len(items), _words(len(baskets))), np.int64)
    np.bitwise_or.at(bits, (codes, rows >> 6), 1 << (rows & 63))
    if np.bitwise_count(bits.view(np.uint64)).sum() < len(rows):
        raise ValueError("A basket repeats an item")
    return items, bits.ravel()


def _unpack_bitmaps(blocks: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Concatenate a shard's blocks into a bitmap matrix with one row per item in the group's ``alphabet``."""
    alphabet = blocks["alphabet"][0].values
    widths = _words(blocks["n_baskets"].to_numpy())
    bitmaps = np.zeros((len(alphabet), widths.sum()), np.int64)
    for items, bits, width, end in zip(
        blocks["items"], blocks["bits"], widths, np.cumsum(widths)
    ):
        codes = encode(items.values, alphabet)
        bitmaps[codes[codes >= 0], end - width : end] = bits.values.to_numpy().reshape(
            -1, width
        )[codes >= 0]
    return alphabet, bitmaps.view(np.uint64)


def _find_frequent_extensions(
    bitmaps: np.ndarray, prefix: np.ndarray | list[int], min_count: float
) -> tuple[np.ndarray, np.ndarray]:
    first_code = prefix[-1] + 1 if len(prefix) else 0
    counts = np.bitwise_count(
        bitmaps[first_code:] & np.bitwise_and.reduce(bitmaps[prefix])
    ).sum(axis=1, dtype=np.uint32)
    (frequent_indices,) = np.nonzero(counts >= min_count)
    return frequent_indices + first_code, counts[frequent_indices]


def _words(num_baskets: int | np.ndarray) -> int | np.ndarray:
    return (num_baskets + 63) // 64
