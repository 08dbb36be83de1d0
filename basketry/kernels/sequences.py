"""Support counting for sequential purchase patterns."""

from functools import lru_cache

import numpy as np
import pyarrow as pa

from basketry.kernels.arrays import (
    encode_lists,
    list_column,
    group_indices_by_code,
    dictionary_encode_sorted,
)


def count_followers(events: pa.Table, candidates: pa.Table) -> pa.Table:
    """Count the ``users`` in this shard who match each ``prefix`` followed by each of its candidate next items.

    ``events`` holds distinct ``user_key, day, item`` rows. Each gets an integer key that sorts by user, then by day.
    Patterns are matched greedily, so only the key of the earliest match end is tracked for each user.
    """
    events = events.sort_by([("user_key", "ascending"), ("day", "ascending")])
    alphabet, codes = dictionary_encode_sorted(events["item"])
    days, day_codes = dictionary_encode_sorted(events["day"])
    event_keys = (
        dictionary_encode_sorted(events["user_key"])[1].astype(np.int64) * len(days)
        + day_codes
    )
    sentinel = np.iinfo(np.int64).max
    # Items missing from this shard have code -1, which indexes the trailing sentinel-only array.
    keys_by_code = [
        np.append(event_keys[indices], sentinel)
        for indices in (*group_indices_by_code(codes, len(alphabet)), [])
    ]

    def extend_matches(end_keys: np.ndarray, code: int) -> np.ndarray:
        next_keys = keys_by_code[code][
            np.searchsorted(keys_by_code[code], end_keys, side="right")
        ]
        return next_keys[next_keys // len(days) == end_keys // len(days)]

    @lru_cache(maxsize=256)
    def find_earliest_ends(prefix: tuple[int, ...]) -> np.ndarray:
        if len(prefix) > 1:
            return extend_matches(find_earliest_ends(prefix[:-1]), prefix[-1])
        purchase_keys = keys_by_code[prefix[0]][:-1]
        return purchase_keys[np.diff(purchase_keys // len(days), prepend=-1) > 0]

    prefixes, next_items = (
        encode_lists(candidates[name], alphabet) for name in ("prefix", "item")
    )
    user_counts = [
        [
            len(extend_matches(find_earliest_ends(tuple(prefix.tolist())), code))
            for code in items
        ]
        for prefix, items in zip(prefixes, next_items)
    ]
    candidate_columns = {
        name: candidates[name].cast(pa.list_(alphabet.type))
        for name in ("prefix", "item")
    }
    return pa.table({**candidate_columns, "users": list_column(user_counts)})
