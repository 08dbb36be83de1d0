"""Shuffle messages exchanged by text blocks and n-gram model shards: rows of compressed arrays, sorted by key."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from basketry.kernels.arrays import concat_ranges
from basketry.llm.kernels.batches import find_run_starts
from basketry.llm.kernels.ngrams import (
    compress_ints,
    compress_sorted_ints,
    get_context_keys,
    expanded,
    expanded_sorted,
    compute_ngram_keys,
)
from basketry.llm.kernels.routing import ShuffleHop

# N-gram counts. Each has a witness: the ID of one block that contains the n-gram.
COUNT_SCHEMA = "shard bigint, keys binary, counts binary, witnesses binary"
# Model entries: each n-gram's count and, as a context, the sum of its arcs' discounted counts (`reserved`).
ENTRY_SCHEMA = "shard bigint, size bigint, keys binary, counts binary, reserved binary"
# Requests list the key prefixes to look up; replies hold the entries matching those prefixes.
REQUEST_SCHEMA = "shard bigint, asker bigint, wanted binary"
REPLY_SCHEMA = "asker bigint, keys binary, counts binary, reserved binary"


def count_block(
    block: int, labels: np.ndarray, length: int, hop: ShuffleHop
) -> list[dict]:
    """Count a block's n-grams of the given length and return `COUNT_SCHEMA` rows."""
    keys, is_valid = compute_ngram_keys(labels, length)
    keys, counts = np.unique(keys[is_valid], return_counts=True)
    return _build_count_rows(
        keys, counts, np.full_like(keys, block), hop.pieces(keys, block)
    )


def relay_counts(rows: pa.Table, hop: ShuffleHop) -> list[dict]:
    """Aggregate `COUNT_SCHEMA` rows by key and partition them for the next hop."""
    keys, counts, witnesses = _sum_counts_by_key(rows)
    return _build_count_rows(
        keys, counts, witnesses, hop.pieces(keys, _get_shard_id(rows))
    )


def entries_of_counts(rows: pa.Table, hop: ShuffleHop) -> list[dict]:
    """Convert a shard's complete unigram counts from `COUNT_SCHEMA` to `ENTRY_SCHEMA` rows."""
    keys, counts, _ = _sum_counts_by_key(rows)
    return _build_entry_rows(keys, counts, 0 * counts, hop, _get_shard_id(rows))


def return_repeated(rows: pa.Table, hop: ShuffleHop) -> list[dict]:
    """Route total counts above one back toward their witness blocks. On this route, block IDs act as shard IDs."""
    keys, counts, witnesses = _sum_counts_by_key(rows)
    repeated_idx = np.flatnonzero(counts > 1)
    repeated_idx = repeated_idx[
        np.argsort(witnesses[repeated_idx] >> hop.shard_bits - hop.bits, kind="stable")
    ]
    shard_slices = hop.pieces(
        witnesses[repeated_idx] << 64 - hop.shard_bits, _get_shard_id(rows)
    )
    return _build_count_rows(
        keys[repeated_idx], counts[repeated_idx], witnesses[repeated_idx], shard_slices
    )


def build_entries_from_counts(
    labels: np.ndarray, rows: pa.Table, order: int, hop: ShuffleHop
) -> list[dict]:
    """Convert the counts returned to a block into `ENTRY_SCHEMA` rows: arcs and their contexts' reserved counts."""
    (keys, counts), block = _sum_counts_by_key(rows)[:2], _get_shard_id(rows)
    last_tokens = np.zeros_like(keys)
    for length in range(2, order + 1):
        is_found, end_positions = _occurrences(keys, labels, length)
        last_tokens[is_found] = labels[end_positions]
    contexts, reserved = _totals(get_context_keys(keys, last_tokens), counts - 1)
    return _build_entry_rows(keys, counts, 0 * counts, hop, block) + _build_entry_rows(
        contexts, 0 * reserved, reserved, hop, block
    )


def relay_entries(rows: pa.Table, hop: ShuffleHop) -> list[dict]:
    """Aggregate and forward `ENTRY_SCHEMA` rows. Entries already at their target shard are merged into one row."""
    return _build_entry_rows(*_totals(*_unpack_entries(rows)), hop, _get_shard_id(rows))


def request_block(
    block: int, labels: np.ndarray, order: int, shift: int, hop: ShuffleHop
) -> list[dict]:
    """Build `REQUEST_SCHEMA` rows for all n-grams in a block, dropping the lowest ``shift`` bits of each key."""
    prefixes = np.concatenate(
        [
            _sort_and_deduplicate(compute_ngram_keys(labels, length)[0] >> shift)
            for length in range(1, order + 1)
        ]
    )
    return _build_request_rows(prefixes, shift, hop, block)


def relay_requests(rows: pa.Table, shift: int, hop: ShuffleHop) -> list[dict]:
    """Deduplicate the prefixes in `REQUEST_SCHEMA` rows and partition them for the next hop."""
    return _build_request_rows(
        _decompress_column(rows, "wanted", expanded_sorted),
        shift,
        hop,
        _get_shard_id(rows),
    )


def build_replies(known: pa.Table, requests: pa.Table, shift: int) -> list[dict]:
    """Build `REPLY_SCHEMA` rows from a shard's entries, or from the replies to its own relayed request."""
    keys, counts, reserved = merge_sorted_entries(known)
    prefixes, rows = keys >> shift, []
    for requester_id, requested_prefixes in zip(requests["asker"], requests["wanted"]):
        requested_prefixes = expanded_sorted(requested_prefixes.as_py())
        starts = np.searchsorted(prefixes, requested_prefixes)
        match_idx = concat_ranges(
            starts, np.searchsorted(prefixes, requested_prefixes, "right") - starts
        )
        rows.append(
            {
                "asker": requester_id.as_py(),
                **_packed(keys[match_idx], counts[match_idx], reserved[match_idx]),
            }
        )
    return rows


def merge_sorted_entries(rows: pa.Table) -> list[np.ndarray]:
    """Merge entry or reply rows with disjoint key ranges into keys, counts and reserved counts, sorted by key."""
    columns = _unpack_entries(rows)
    sort_idx = np.argsort(columns[0], kind="stable")
    for column in columns:
        column[:] = column[sort_idx]
    return columns


def _unpack_entries(rows: pa.Table) -> list[np.ndarray]:
    return [
        _decompress_column(rows, "keys", expanded_sorted),
        _decompress_column(rows, "counts"),
        _decompress_column(rows, "reserved"),
    ]


def _occurrences(
    keys: np.ndarray, labels: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys matching a block's n-grams of this length, and one end position for each match."""
    unique_keys, sort_idx, starts = _group_keys(compute_ngram_keys(labels, length)[0])
    candidate_idx = np.searchsorted(unique_keys[:-1], keys)
    is_found = unique_keys[candidate_idx] == keys
    return is_found, sort_idx[starts[candidate_idx[is_found]]]


def _build_count_rows(
    keys: np.ndarray,
    counts: np.ndarray,
    witnesses: np.ndarray,
    shard_slices: Iterable[tuple[int, slice]],
) -> list[dict]:
    return [
        {
            "shard": shard_id,
            "keys": compress_sorted_ints(keys[span]),
            "counts": compress_ints(counts[span]),
            "witnesses": compress_ints(witnesses[span]),
        }
        for shard_id, span in shard_slices
    ]


def _build_entry_rows(
    keys: np.ndarray,
    counts: np.ndarray,
    reserved: np.ndarray,
    hop: ShuffleHop,
    sender_id: int,
) -> list[dict]:
    return [
        {
            "shard": shard_id,
            "size": len(keys[span]),
            **_packed(keys[span], counts[span], reserved[span]),
        }
        for shard_id, span in hop.pieces(keys, sender_id)
    ]


def _build_request_rows(
    prefixes: np.ndarray, shift: int, hop: ShuffleHop, requester_id: int
) -> list[dict]:
    prefixes = _sort_and_deduplicate(prefixes)
    return [
        {
            "shard": shard_id,
            "asker": requester_id,
            "wanted": compress_sorted_ints(prefixes[span]),
        }
        for shard_id, span in hop.pieces(prefixes << shift, requester_id)
    ]


def _sort_and_deduplicate(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Sorts the input in place to avoid a copy."""
    values.sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def _packed(
    keys: np.ndarray, counts: np.ndarray, reserved: np.ndarray
) -> dict[str, bytes]:
    return {
        "keys": compress_sorted_ints(keys),
        "counts": compress_ints(counts),
        "reserved": compress_ints(reserved),
    }


def _sum_counts_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, sort_idx, starts = _group_keys(
        _decompress_column(rows, "keys", expanded_sorted)
    )
    return (
        keys,
        _sum_runs(_decompress_column(rows, "counts")[sort_idx], starts),
        _decompress_column(rows, "witnesses")[sort_idx[starts]],
    )


def _totals(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys in ascending order, followed by each column's sum per key."""
    unique_keys, sort_idx, starts = _group_keys(keys)
    return [unique_keys, *(_sum_runs(column[sort_idx], starts) for column in columns)]


def _sum_runs(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    running_totals = np.cumsum(values, out=values)
    return np.diff(running_totals[np.roll(starts, -1) - 1], prepend=np.uint64(0))


def _group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, the indices that sort all keys, and each group's start offset in sorted order.

    Sorting keys with their index packed into the low bits is much faster than argsort, and leaves few out of order.
    """
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    indexed_keys = np.arange(len(keys), dtype=np.uint64)
    indexed_keys |= keys & ~index_mask
    indexed_keys.sort()
    sort_idx = np.bitwise_and(indexed_keys, index_mask, out=indexed_keys).view(np.int64)
    keys = keys[sort_idx]
    if (keys[1:] < keys[:-1]).any():
        sort_idx[:] = sort_idx[np.argsort(keys, kind="stable")]
        keys.sort(kind="stable")
    starts = find_run_starts(keys)
    return keys[starts], sort_idx, starts


def _decompress_column(
    rows: pa.Table, name: str, decompress: Callable[[bytes], np.ndarray] = expanded
) -> np.ndarray:
    return np.concatenate(
        [np.zeros(0, np.uint64), *(decompress(value.as_py()) for value in rows[name])]
    )


def _get_shard_id(rows: pa.Table) -> int:
    return rows["shard"][0].as_py()
