"""Top-k rule matching per user for large rule sets over few items, evaluating 64 users per instruction."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.kernels.arrays import encode

_WORDS_AT_ONCE = 1 << 15


def first_matches(
    users: pa.Table, rules: pa.Table, columns: list[str], k: int | None = 1
) -> pa.Table:
    """Return the first matching rule for each of a user's top ``k`` offered items, or for all if ``k`` is None.

    Rules are evaluated in ``priority`` order. Once an item is offered, later rules with that consequent no longer
    match the user, and users with ``k`` offers become inactive. ``columns`` are selected from the two input tables.
    """
    rules = rules.sort_by("priority")
    rule_items = pa.chunked_array(
        [*pc.list_flatten(rules["antecedent"]).chunks, *rules["consequent"].chunks]
    )
    alphabet = pc.unique(rule_items)
    conditions = _build_rule_conditions(rules, alphabet)
    bitmaps = _build_predicate_bitmaps(users["items"], alphabet)
    active_users = np.arange(users.num_rows)
    remaining = np.full(users.num_rows, k or len(alphabet))

    matched_users, matched_rules, offset = [], [], 0
    while offset < len(conditions) and len(active_users):
        rule_batch = conditions[
            offset : offset + max(1, _WORDS_AT_ONCE // bitmaps.shape[1])
        ]
        user_idx, rule_idx = _select_new_offers(bitmaps, rule_batch, remaining)
        matched_users.append(active_users[user_idx])
        matched_rules.append(offset + rule_idx)
        offset += len(rule_batch)
        if len(user_idx):
            np.subtract.at(remaining, user_idx, 1)
            _clear_bits(bitmaps, rule_batch[rule_idx, -1], user_idx)
            _clear_bits(bitmaps, -1, user_idx[remaining[user_idx] == 0])
            if 2 * np.count_nonzero(remaining) <= len(remaining):
                bitmaps = _filter_user_bitmaps(bitmaps, remaining > 0)
                active_users = active_users[remaining > 0]
                remaining = remaining[remaining > 0]

    tables = users.drop_columns("items").take(
        np.concatenate(matched_users)
    ), rules.take(np.concatenate(matched_rules))
    return pa.table(
        {name: tables[name not in users.column_names][name] for name in columns}
    )


def _select_new_offers(
    bitmaps: np.ndarray, conditions: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return user and rule indices of the first match per user and item, up to each user's ``remaining`` quota."""
    matches = bitmaps[conditions[:, -1]] & bitmaps[-1]
    for predicate_idx in conditions[:, :-1].T:
        matches &= bitmaps[predicate_idx]
    rule_idx, word_idx = np.nonzero(matches)
    match_idx, bit_idx = np.nonzero(
        np.unpackbits(
            matches[rule_idx, word_idx].view(np.uint8), bitorder="little"
        ).reshape(-1, 64)
    )
    user_idx = 64 * word_idx[match_idx] + bit_idx
    rule_idx = rule_idx[match_idx]

    first_idx = np.unique(
        user_idx * len(bitmaps) + conditions[rule_idx, -1], return_index=True
    )[1]
    user_idx, rule_idx = np.divmod(
        np.sort(user_idx[first_idx] * len(conditions) + rule_idx[first_idx]),
        len(conditions),
    )
    within_quota = (
        np.arange(len(user_idx)) - np.searchsorted(user_idx, user_idx)
        < remaining[user_idx]
    )
    return user_idx[within_quota], rule_idx[within_quota]


def _build_rule_conditions(rules: pa.Table, alphabet: pa.Array) -> np.ndarray:
    """Build one row of predicate indices per rule (see `_build_predicate_bitmaps`).

    A rule matches when all its predicates are true. The last one checks that the user lacks the consequent.
    """
    lengths = pc.list_value_length(rules["antecedent"]).to_numpy()
    conditions = np.full((len(lengths), lengths.max()), 2 * len(alphabet))
    conditions[np.arange(lengths.max()) < lengths[:, None]] = encode(
        pc.list_flatten(rules["antecedent"]), alphabet
    )
    return np.column_stack(
        [conditions, len(alphabet) + encode(rules["consequent"], alphabet)]
    )


def _build_predicate_bitmaps(items: pa.ChunkedArray, alphabet: pa.Array) -> np.ndarray:
    """Build one user bitmap per predicate.

    With n items, row i is "has item i", row n + i is "lacks item i", and row 2n is "is active".
    """
    has_item = np.zeros((len(alphabet) + 1, -(-len(items) // 64)), np.int64)
    user_idx = pc.list_parent_indices(items).to_numpy()
    np.bitwise_or.at(
        has_item,
        (encode(pc.list_flatten(items), alphabet), user_idx >> 6),
        1 << (user_idx & 63),
    )
    return np.vstack(
        [has_item[:-1], ~has_item[:-1], _packed(np.ones((1, len(items)), bool))]
    )


def _clear_bits(
    bitmaps: np.ndarray, predicate_idx: np.ndarray | int, user_idx: np.ndarray
) -> None:
    np.bitwise_and.at(bitmaps, (predicate_idx, user_idx >> 6), ~(1 << (user_idx & 63)))


def _filter_user_bitmaps(bitmaps: np.ndarray, user_mask: np.ndarray) -> np.ndarray:
    chunks = np.array_split(bitmaps.view(np.uint8), -(-bitmaps.size // _WORDS_AT_ONCE))
    unpacked = (
        np.unpackbits(chunk, axis=1, count=len(user_mask), bitorder="little")
        for chunk in chunks
    )
    return np.vstack([_packed(bits.compress(user_mask, axis=1)) for bits in unpacked])


def _packed(bits: np.ndarray) -> np.ndarray:
    packed = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    ).view(np.int64)
