"""Test the epsilon grid order join against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from basketry.llm import embedding_dedup
from basketry.llm.embedding_dedup import find_embedding_duplicate_groups
from basketry.llm.kernels.grid_join import Interval, find_candidate_leaf_pairs
from basketry.plans.sizing import create_local_df
from tests.llm.corpora import sort_rows, collect_sorted_rows, with_conflicting_columns


def make_embeddings_df(
    spark, rows: list[tuple], dtypes: tuple[str, str] = ("float", "int")
):
    schema = "vec_id bigint, embedding array<{}>, label {}".format(*dtypes)
    return with_conflicting_columns(create_local_df(spark, rows, schema).repartition(3))


def reference_duplicate_groups(rows: list[tuple], min_cosine: float) -> list[tuple]:
    ids, matrix, labels = (np.array(column) for column in zip(*rows))
    norms = np.linalg.norm(matrix, axis=1)
    adjacency = (matrix @ matrix.T / np.outer(norms, norms) >= min_cosine) & (
        labels[:, None] == labels
    )
    component_ids = ids
    while not np.array_equal(
        component_ids,
        propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1),
    ):
        component_ids = propagated_ids
    return sort_rows(
        zip(
            *(
                column.tolist()
                for column in (
                    ids,
                    adjacency.sum(axis=1) - 1,
                    component_ids,
                    ids == component_ids,
                )
            )
        )
    )


def generate_embeddings(count: int, dim: int) -> list[tuple]:
    """Generate random embeddings. A third cluster around one direction, and every tenth is an exact duplicate."""
    rng = np.random.default_rng(dim)
    matrix = rng.normal(size=(count, dim)) * rng.uniform(0.1, 50, (count, 1))
    matrix[::3] = 1 + 0.25 * rng.normal(size=matrix[::3].shape)
    matrix[::10] = matrix[1]
    labels = rng.choice(3, count, p=[0.8, 0.15, 0.05])
    return list(
        zip(
            rng.permutation(count).tolist(),
            matrix.astype(np.float32).tolist(),
            labels.tolist(),
        )
    )


@pytest.mark.parametrize(
    ("width", "min_cosine", "block_rows"),
    [(3, 0.995, 20), (12, 0.93, 2048), (6, 0.93, 300)],
)
def test_groups_match_brute_force(spark, width, min_cosine, block_rows):
    rows = generate_embeddings(1200, width)
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, rows), min_cosine, block_rows
        )
    ) == reference_duplicate_groups(rows, min_cosine)


def test_prunes_distant_block_pairs(spark, monkeypatch, no_broadcasts):
    candidate_fractions = []
    original_nearby_blocks = embedding_dedup.nearby_blocks

    def spy_nearby_blocks(blocks, n_blocks, epsilon):
        pairs_df = original_nearby_blocks(blocks, n_blocks, epsilon)
        candidate_fractions.append(pairs_df.count() / math.comb(n_blocks + 1, 2))
        return pairs_df

    monkeypatch.setattr(embedding_dedup, "nearby_blocks", spy_nearby_blocks)
    rows = [
        (n, vector, 0)
        for n, vector in enumerate(
            np.random.default_rng(0).normal(size=(1500, 3)).tolist()
        )
    ]
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(
            make_embeddings_df(spark, rows, ("double", "int")), 0.9995, 15
        )
    ) == reference_duplicate_groups(rows, 0.9995)
    assert candidate_fractions[0] < 0.15


def test_prunes_distant_intervals_within_task():
    points = np.linspace(0, 1, 4096).reshape(-1, 1)
    full_interval = Interval(0, 4096)
    assert (
        len(list(find_candidate_leaf_pairs(points, full_interval, full_interval, 0.01)))
        == 16 + 15
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    singleton_rows = [
        *(
            (10 * copy + n, vector, "a")
            for copy in (1, 2)
            for n, vector in enumerate(invalid_vectors)
        ),
        *[
            (30, [1.0, 1.0], None),
            (31, [1.0, 1.0], None),
            (32, [1.0, 1.0], "b"),
            (33, [1.0, 1.0, 0.0], "a"),
        ],
        (None, [1.0, 1.0], "a"),
    ]
    duplicate_rows = [
        (3, [1e-300, 1e-300], "a"),
        (2, [1e300, 1.1e300], "a"),
        (4, [1.0, 1.0], "a"),
        (4, [1.0, 1.0], "a"),
    ]
    expected = [
        *((n, 0, n, True) for n, *_ in singleton_rows),
        *((n, 3, 2, n == 2) for n, *_ in duplicate_rows),
    ]
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(
            make_embeddings_df(
                spark, singleton_rows + duplicate_rows, ("double", "string")
            )
        )
    ) == sort_rows(expected)


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [4.0, 3.0], 0), (3, [4.0, -3.0001], 0)]
    assert collect_sorted_rows(
        find_embedding_duplicate_groups(make_embeddings_df(spark, rows), 0.8)
    ) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)]


def test_empty_table(spark):
    assert (
        find_embedding_duplicate_groups(make_embeddings_df(spark, [])).collect() == []
    )
