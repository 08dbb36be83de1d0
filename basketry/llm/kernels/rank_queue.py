"""Byte-pair encoding (BPE) using a bucket queue keyed by merge rank.

Tokens form a linked list. Each bucket holds the positions at which its merge was valid when they were enqueued.
Deletion is lazy: entries invalidated by another merge stay in their bucket and are skipped when popped.
Runtime is therefore linear in the number of bytes regardless of pre-token length, and many pre-tokens share one queue.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from basketry.llm.kernels.batches import lengths_to_offsets, find_run_starts


class RankQueue:
    """A bucket queue of positions, indexed by a 64-ary bitmap tree in which each set bit marks a non-empty subtree."""

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self._n_ranks = n_ranks
        self._levels = [[0] * -(-n_ranks // 64)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * -(-len(self._levels[-1]) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position by rank. Ranks of ``n_ranks`` or more indicate no merge and are ignored."""
        valid_indices = np.flatnonzero(ranks < self._n_ranks)
        order = valid_indices[np.argsort(ranks[valid_indices], kind="stable")]
        ranks, positions = ranks[order], positions[order]
        starts = find_run_starts(ranks).tolist()
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._buckets:
                for level, words in enumerate(self._levels):
                    word_index, bit = divmod(rank >> 6 * level, 64)
                    words[word_index] |= 1 << bit
            self._buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and all its positions, using one find-first-set per level."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        for level, words in enumerate(self._levels):
            word_index, bit = divmod(rank >> 6 * level, 64)
            words[word_index] &= ~(1 << bit)
            if words[word_index]:
                break
        return rank, np.concatenate(self._buckets.pop(rank))


class MergeTable:
    """A lookup table from token pairs to merged tokens. A token's vocabulary index is both its id and its rank."""

    def __init__(self, tokens: Sequence[bytes | None]):
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary has a token for each of the 256 bytes"
            )
        self._none = len(tokens)
        self._of_byte = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        self._pairs, self._merged = np.array(
            [*merges, (2**63 - 1, self._none)]
        ).T.copy()

    def apply(
        self, content: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each run of bytes independently and return flat token ids and per-run token counts.

        Within a run, the adjacent pair with the lowest rank is merged first, with ties broken left to right.
        """
        # Surround each run with sentinels to prevent merges across runs.
        tokens = np.insert(
            self._of_byte[content], lengths_to_offsets(lengths), self._none
        )
        sentinel_positions = np.flatnonzero(tokens == self._none)
        all_positions = np.arange(len(tokens), dtype=np.int32)
        prev_index = all_positions - 1
        next_index = all_positions + 1
        pair_rank = self._rank_of(tokens, np.roll(tokens, -1))
        queue = RankQueue(self._none)
        queue.push(pair_rank, all_positions)

        while queue:
            rank, queued = queue.pop()
            candidates = np.sort(queued[pair_rank[queued] == rank])
            if not len(candidates):
                continue
            positions = _select_non_overlapping_pairs(candidates, next_index)
            successors = next_index[next_index[positions]]
            left_token = tokens[prev_index[positions]]
            left_token[1:][successors[:-1] == positions[1:]] = rank
            left_rank = self._rank_of(left_token, rank)
            right_rank = self._rank_of(rank, tokens[successors])

            if (creates_lower_rank := np.minimum(left_rank, right_rank) < rank).any():
                is_safe = _select_safe_merges(
                    creates_lower_rank, np.searchsorted(sentinel_positions, positions)
                )
                queue.push(pair_rank[candidates], candidates)
                positions = positions[is_safe]
                successors = successors[is_safe]
                left_rank = left_rank[is_safe]
                right_rank = right_rank[is_safe]

            removed_positions = next_index[positions]
            (
                tokens[positions],
                tokens[removed_positions],
                pair_rank[removed_positions],
            ) = (rank, self._none, self._none)
            next_index[positions], prev_index[successors] = successors, positions
            pair_rank[positions], pair_rank[prev_index[positions]] = (
                right_rank,
                left_rank,
            )
            changed_positions = np.concatenate(
                [
                    prev_index[positions],
                    positions[np.append(successors[:-1] != positions[1:], True)],
                ]
            )
            queue.push(pair_rank[changed_positions], changed_positions)

        output_positions = np.flatnonzero(tokens != self._none)
        return tokens[output_positions], np.diff(
            np.searchsorted(output_positions, sentinel_positions)
        )

    def _rank_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.asarray(left, np.int64) << 32 | right
        indices = np.searchsorted(self._pairs, pair_keys)
        return np.where(
            self._pairs[indices] == pair_keys, self._merged[indices], self._none
        ).astype(np.int32)


def _select_non_overlapping_pairs(
    positions: np.ndarray, next_index: np.ndarray
) -> np.ndarray:
    """Select every other pair, starting with the first, in each chain of overlapping pairs such as ``aaaaa``."""
    overlaps = next_index[positions[:-1]] == positions[1:]
    if not overlaps.any():
        return positions
    indices = np.arange(len(positions))
    chain_starts = np.maximum.accumulate(
        np.where(np.append(False, overlaps), 0, indices)
    )
    return positions[(indices - chain_starts) % 2 == 0]


def _select_safe_merges(
    creates_lower_rank: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the merges that can be applied in this iteration.

    If a merge creates a lower-ranked pair, later merges in the same run are deferred until that pair is processed.
    """
    preceding_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
    return preceding_counts == preceding_counts[np.searchsorted(run_ids, run_ids)]
