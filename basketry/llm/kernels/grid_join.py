"""The epsilon grid order join within and between two sorted blocks of vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from basketry.llm.kernels.forest import union_components

_LEAF_ROWS = 256


class Interval(NamedTuple):
    """A half-open row range, ``start <= row < end``."""

    start: int
    end: int

    def halves(self) -> list["Interval"]:
        """Split the interval in half, or return it unsplit if it is small enough for pairwise comparison."""
        middle = (self.start + self.end) // 2
        is_leaf = self.end - self.start <= _LEAF_ROWS
        return (
            [self]
            if is_leaf
            else [Interval(self.start, middle), Interval(middle, self.end)]
        )


def rescale_vectors(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return equal-length vectors as a rescaled float64 matrix, along with its row norms.

    Scaling by powers of two is exact and prevents overflow and underflow when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def normalize_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalize vectors of any length, then truncate or pad to ``width``. Truncation never increases distances."""
    lengths = pc.list_value_length(vectors).to_numpy()
    normalized = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        matrix, norms = rescale_vectors(vectors.filter(lengths == length))
        normalized[lengths == length, :length] = matrix[:, :width] / norms[:, None]
    return normalized


def find_candidate_leaf_pairs(
    points: np.ndarray, a: Interval, b: Interval, epsilon: float
) -> Iterator[tuple[Interval, Interval]]:
    """Recursively split two intervals into leaf pairs, pruning those with bounding boxes over ``epsilon`` apart."""
    left, right = points[slice(*a)], points[slice(*b)]
    gaps = np.maximum(
        0, np.maximum(left.min(0) - right.max(0), right.min(0) - left.max(0))
    )
    if gaps @ gaps > epsilon**2:
        return
    child_pairs = [
        (child_a, child_b)
        for child_a in a.halves()
        for child_b in b.halves()
        if child_a <= child_b
    ]
    if child_pairs == [(a, b)]:
        yield a, b
    else:
        for child_a, child_b in child_pairs:
            yield from find_candidate_leaf_pairs(points, child_a, child_b, epsilon)


def join_intervals(
    rows: pa.StructArray, a: Interval, b: Interval, min_cosine: float, epsilon: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the link count, including duplicates, and component root for each row of ``vector, point, copies``."""
    matrix, norms = rescale_vectors(rows.field("vector"))
    points = rows.field("point").flatten().to_numpy().reshape(len(rows), -1)
    copies = rows.field("copies").to_numpy()
    n_links = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for leaf_a, leaf_b in find_candidate_leaf_pairs(points, a, b, epsilon):
        left, right = slice(*leaf_a), slice(*leaf_b)
        adjacency = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
            >= min_cosine
        )
        if leaf_a == leaf_b:
            adjacency = np.triu(adjacency, 1)
        if adjacency.any():
            n_links[left] += adjacency @ copies[right]
            n_links[right] += copies[left] @ adjacency
            left_indices, right_indices = np.nonzero(adjacency)
            roots = union_components(
                roots, leaf_a.start + left_indices, leaf_b.start + right_indices
            )
    return n_links, roots
