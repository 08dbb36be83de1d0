"""Counting kernels for baskets stored as item lists, which outperform bitmaps on sparse, high-cardinality data."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.arrays import (
    encode,
    encode_lists,
    list_column,
    group_indices_by_code,
    concat_ranges,
    dictionary_encode_sorted,
)

_ENTRIES_PER_CHUNK = 4_000_000
_PAIRS_PER_BATCH = 500_000
_PAIRS_AT_ONCE = 65_536


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count item co-occurrences in sorted ``items`` lists.

    Each output row has an ``item_a``, the co-occurring items that sort after it (``item_b``) and the basket count
    of each pair (``together``).
    """
    for baskets in _coalesce_batches(batches):
        alphabet, codes = dictionary_encode_sorted(pc.list_flatten(baskets))
        suffix_lengths = _count_following(pc.list_value_length(baskets).to_numpy())
        stripes, num_pairs = [], 0
        for code, indices in enumerate(group_indices_by_code(codes, len(alphabet))):
            neighbors, pair_counts = _count_codes(
                codes[concat_ranges(indices + 1, suffix_lengths[indices])],
                len(alphabet),
            )
            stripes.append((code, neighbors, pair_counts))
            num_pairs += len(neighbors)
            if num_pairs >= _PAIRS_PER_BATCH or code == len(alphabet) - 1:
                codes_a, codes_b, counts = zip(*stripes)
                columns = [
                    alphabet.take(list(codes_a)),
                    list_column(codes_b, alphabet),
                    list_column(counts),
                ]
                yield pa.record_batch(columns, names=["item_a", "item_b", "together"])
                stripes, num_pairs = [], 0


def count_pairs_among(
    batches: Iterator[pa.RecordBatch], known: list
) -> Iterator[pa.RecordBatch]:
    """Count pairs like `count_pairs` for a small set of ``known`` items, using one counter per possible pair.

    Baskets are not retained between batches, so memory scales with the number of items rather than baskets.
    """
    alphabet = pc.unique(pa.array(known)).sort()
    widths = np.arange(len(alphabet), 0, -1)
    starts = np.cumsum(widths) - widths
    totals = np.zeros(widths.sum(), np.int64)
    for batch in batches:
        baskets = batch["items"].drop_null()
        alphabet = alphabet.cast(baskets.type.value_type)
        for rows in _split_by_size(pc.list_value_length(baskets).to_numpy()):
            codes = encode(pc.list_flatten(baskets[rows]), alphabet)
            suffix_lengths = _count_following(
                np.bincount(
                    pc.list_parent_indices(baskets[rows]).to_numpy()[codes >= 0]
                )
            )
            codes = codes[codes >= 0]
            for chunk in _split_by_size(suffix_lengths):
                neighbors = codes[
                    concat_ranges(
                        np.arange(chunk.start, chunk.stop) + 1, suffix_lengths[chunk]
                    )
                ]
                np.add.at(
                    totals,
                    np.repeat(
                        starts[codes[chunk]] - codes[chunk], suffix_lengths[chunk]
                    )
                    + neighbors,
                    1,
                )

    for chunk in _split_by_size(widths) if totals.any() else ():
        stripes = [
            totals[start : start + width]
            for start, width in zip(starts[chunk], widths[chunk])
        ]
        neighbors = [
            code + np.flatnonzero(stripe)
            for code, stripe in enumerate(stripes, chunk.start)
        ]
        pair_counts = [stripe[stripe > 0] for stripe in stripes]
        columns = [
            alphabet[chunk],
            list_column(neighbors, alphabet),
            list_column(pair_counts),
        ]
        yield pa.record_batch(columns, names=["item_a", "item_b", "together"])


def value_extensions(entries: pa.Table, prefixes: pa.Table, max_size: int) -> pa.Table:
    """Extend each prefix with every item that sorts after it and appears on the same receipt.

    ``entries`` holds ``receipt_id, item, value`` rows. For each extension, return its number of ``receipts``, its
    total ``value`` in them, and an upper ``bound`` on the value of any longer itemset of at most ``max_size`` items
    that starts with it.
    """
    entries = entries.sort_by([("receipt_id", "ascending"), ("item", "ascending")])
    alphabet, codes = dictionary_encode_sorted(entries["item"])
    receipt_codes = dictionary_encode_sorted(entries["receipt_id"])[1]
    values = entries["value"].to_numpy()
    suffix_lengths = _count_following(np.bincount(receipt_codes))
    suffix_max = _max_following(values, suffix_lengths)
    suffix_sum = _sum_following(values, suffix_lengths)
    indices_by_code = [
        *group_indices_by_code(codes, len(alphabet)),
        np.empty(0, np.int64),
    ]

    def intersect_receipts(
        acc: tuple[np.ndarray, np.ndarray], code: int
    ) -> tuple[np.ndarray, np.ndarray]:
        (indices, itemset_values), item_indices = acc, indices_by_code[code]
        _, left_idx, right_idx = np.intersect1d(
            receipt_codes[indices],
            receipt_codes[item_indices],
            assume_unique=True,
            return_indices=True,
        )
        return (
            item_indices[right_idx],
            itemset_values[left_idx] + values[item_indices[right_idx]],
        )

    def extend_prefix(prefix: np.ndarray) -> tuple[np.ndarray, ...]:
        indices, itemset_values = reduce(
            intersect_receipts,
            prefix[1:],
            (indices_by_code[prefix[0]], values[indices_by_code[prefix[0]]]),
        )
        extension_idx = concat_ranges(indices + 1, suffix_lengths[indices])
        itemset_values = (
            np.repeat(itemset_values, suffix_lengths[indices]) + values[extension_idx]
        )
        upper_bounds = itemset_values + np.minimum(
            (max_size - len(prefix) - 1) * suffix_max[extension_idx],
            suffix_sum[extension_idx],
        )
        items, inverse, receipt_counts = np.unique(
            codes[extension_idx], return_inverse=True, return_counts=True
        )
        sums = np.zeros((2, len(items)), np.int64)
        np.add.at(sums[0], inverse, itemset_values)
        np.add.at(sums[1], inverse, upper_bounds)
        return items, receipt_counts, *sums

    items, *metrics = zip(
        *map(extend_prefix, encode_lists(prefixes["prefix"], alphabet))
    )
    prefix_column = prefixes["prefix"].cast(pa.list_(alphabet.type))
    columns = [prefix_column, list_column(items, alphabet), *map(list_column, metrics)]
    return pa.table(columns, names=["prefix", "item", "receipts", "value", "bound"])


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ChunkedArray]:
    """Coalesce batches into chunks of bounded size. Pre-aggregating more baskets at once reduces shuffle volume."""
    buffer, num_entries = [], 0
    for batch in batches:
        buffer.append(batch["items"].drop_null())
        num_entries += len(batch["items"].values)
        if num_entries >= _ENTRIES_PER_CHUNK:
            yield pa.chunked_array(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield pa.chunked_array(buffer)


def _split_by_size(sizes: np.ndarray) -> list[slice]:
    """Split a sequence into slices whose total size, excluding each slice's last element, is bounded."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // _PAIRS_AT_ONCE, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def _count_codes(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    if 16 * len(codes) < size:
        return np.unique(codes, return_counts=True)
    counts = np.bincount(codes)
    return np.flatnonzero(counts), counts[counts > 0]


def _count_following(lengths: np.ndarray) -> np.ndarray:
    """For each element of the flattened lists, count the elements after it in the same list."""
    return np.repeat(np.cumsum(lengths), lengths) - np.arange(lengths.sum()) - 1


def _sum_following(values: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    cumulative_sum = np.cumsum(values)
    return cumulative_sum[np.arange(len(values)) + suffix_lengths] - cumulative_sum


def _max_following(values: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Return the maximum value after each element in its list, or 0 if none, doubling the window on each pass."""
    suffix_max = np.where(suffix_lengths > 0, np.roll(values, -1), 0)
    window = 1
    while window < suffix_lengths.max():
        suffix_max = np.where(
            suffix_lengths > window,
            np.maximum(suffix_max, np.roll(suffix_max, -window)),
            suffix_max,
        )
        window = 2 * window
    return suffix_max
