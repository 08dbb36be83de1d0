"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003)."""

import numpy as np

from basketry.llm.kernels.ngrams import BOUNDARY_HASH, extended, compute_ngram_keys

_LANE_TOKENS = 64


class BackoffAutomaton:
    """A backoff automaton restricted to the states and arcs reachable from one block of texts.

    Array entry ``i`` represents an n-gram: both the arc that consumes its last token and the resulting state.
    The last entry, ``-1``, represents the root state and its out-of-vocabulary arc.
    """

    def __init__(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        reserved: np.ndarray,
        order: int,
        pseudocount: float,
        total: float,
    ):
        """Initialize the automaton from ``keys`` sorted in ascending order.

        ``total`` is the sum of all unigram counts after adding ``pseudocount`` to each. ``reserved`` is the sum of
        the discounted counts of each state's outgoing arcs, including arcs stored outside this block.
        """
        self._order = order
        self._keys = np.append(keys, ~np.uint64(0))
        # Keys are uniformly distributed, so a prefix index gives each lookup its starting position.
        self._shift = 63 - len(keys).bit_length()
        prefix_counts = np.bincount((self._keys >> self._shift).view(np.int64)).astype(
            np.int32
        )
        self._first_with_prefix = (
            np.cumsum(prefix_counts, dtype=np.int32) - prefix_counts
        )
        self._counts = np.append(counts, 0.0)
        self._arc_probability = (self._counts + pseudocount) / total
        self._failure_probability = 1 - np.append(reserved, 0.0) / np.maximum(
            self._counts, 1
        )
        self._failure = np.full(len(self._keys), -1, np.int32)
        self._target = np.append(np.arange(len(keys), dtype=np.int32), np.int32(-1))

    def wire(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Set the weights, target states and failure arcs for the n-grams in a sequence of complete texts.

        Keys are opaque hashes, so each n-gram's context and suffix are derived from an occurrence in the input.
        Returns an in-vocabulary mask and the unigram log10 probability of each token.
        """
        unigram_arcs = lower_order_arcs = self._arcs(labels)
        for length in range(2, self._order + 1):
            keys, is_within_text = compute_ngram_keys(labels, length)
            # The input ends with a boundary token, which wraps around to be the first token's context.
            positions = np.flatnonzero(
                is_within_text
                & (lower_order_arcs >= 0)
                & np.roll(lower_order_arcs >= 0, 1)
            )
            current_arcs = np.full(len(labels), -1)
            current_arcs[positions] = arcs = self._arcs(keys[positions])
            positions = positions[(arcs >= 0) & (self._failure[arcs] < 0)]

            arcs = current_arcs[positions]
            source = lower_order_arcs[positions - 1]
            suffix = lower_order_arcs[positions]
            backoff_probability = (
                self._failure_probability[source] * self._arc_probability[suffix]
            )
            self._arc_probability[arcs] = (self._counts[arcs] - 1) / self._counts[
                source
            ] + backoff_probability
            self._failure[arcs] = suffix
            is_terminal = (labels[positions] == BOUNDARY_HASH) | (length == self._order)
            self._target[arcs[is_terminal]] = self._target[suffix[is_terminal]]
            lower_order_arcs = current_arcs
        return unigram_arcs >= 0, np.log10(self._arc_probability[unigram_arcs])

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return each token's log10 probability given its left context. Call `wire` on the texts first.

        The token stream is split into lanes processed in lockstep. A state depends only on the last ``order - 1``
        tokens, so warming up each lane on those tokens gives the same state as a sequential scan.
        """
        n_warmup = self._order - 1
        padded = np.pad(labels, (n_warmup, -len(labels) % _LANE_TOKENS), mode="wrap")
        starts = np.arange(0, len(labels), _LANE_TOKENS)
        states = np.full(len(starts), -1)
        log_probs = np.empty((len(starts), n_warmup + _LANE_TOKENS))
        for step in range(n_warmup + _LANE_TOKENS):
            states, log_probs[:, step] = self._read(states, padded[starts + step])
        return log_probs[:, n_warmup:].ravel()[: len(labels)]

    def _read(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, following failure arcs until an arc matches or the root is reached."""
        arcs = self._arcs_from(states, labels)
        log_probs = np.zeros(len(states))
        unmatched = np.flatnonzero((arcs < 0) & (states >= 0))
        while len(unmatched):
            log_probs[unmatched] += np.log10(
                self._failure_probability[states[unmatched]]
            )
            states[unmatched] = self._failure[states[unmatched]]
            arcs[unmatched] = self._arcs_from(states[unmatched], labels[unmatched])
            unmatched = unmatched[(arcs[unmatched] < 0) & (states[unmatched] >= 0)]
        return self._target[arcs], log_probs + np.log10(self._arc_probability[arcs])

    def _arcs_from(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        return self._arcs(extended(self._keys[states] * (states >= 0), labels))

    def _arcs(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is missing."""
        positions = self._first_with_prefix[
            (keys >> self._shift).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[positions] < keys)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._keys[positions[pending]] < keys[pending]]
        return np.where(self._keys[positions] == keys, positions, -1)
