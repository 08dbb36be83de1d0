"""Tests for connected components, community detection and PageRank centrality."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from basketry.operators.graph import centrality, communities, connected_components
from basketry.plans.sizing import create_local_df
from basketry.queries import items, items_sql
from basketry.queries.sql_parts import BASKETS, LINKS, build_query
from tests.agreement import fetch_sql_rows
from tests.plain import reference_components, collect_sorted_rows
from tests.warehouses import write_warehouse


def make_links_df(spark, edges):
    return create_local_df(spark, edges, "item_a bigint, item_b bigint, weight double")


def fetch_warehouse_links(folder, weight_expr):
    query = f"SELECT item, neighbour, {weight_expr} FROM links WHERE item < neighbour"
    return fetch_sql_rows(folder, build_query(BASKETS, LINKS, query))


def compute_exact_pagerank(edges):
    node_index = {
        node: index
        for index, node in enumerate(
            sorted({node for edge in edges for node in edge[:2]})
        )
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def modularity(edges, labels):
    total_weight = sum(weight for *_, weight in edges)
    degrees = Counter()
    for src, dst, weight in edges:
        degrees[labels[src]] += weight
        degrees[labels[dst]] += weight
    internal_weight = sum(
        weight for src, dst, weight in edges if labels[src] == labels[dst]
    )
    return internal_weight / total_weight - sum(
        (degree / (2 * total_weight)) ** 2 for degree in degrees.values()
    )


@pytest.mark.usefixtures("either_plan")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(14)
    edges = [(n, n + 1) for n in range(-50, 150)] + [
        (1000, n) for n in range(900, 1000)
    ]
    edges += [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(90)]
    labels = reference_components(edges)
    sizes = Counter(labels.values())
    result_df = connected_components(
        make_links_df(spark, [(*edge, 1.0) for edge in edges])
    )
    assert collect_sorted_rows(result_df) == sorted(
        (node, label, sizes[label]) for node, label in labels.items()
    )


def test_weakly_joined_cliques_form_separate_communities(spark):
    edges = [
        (a, b, 1.0)
        for start in (0, 10, 20)
        for a, b in combinations(range(start, start + 6), 2)
    ]
    result_df = communities(
        make_links_df(spark, [*edges, (5, 10, 0.1), (15, 20, 0.1), (50, 51, 1.0)])
    )
    assert collect_sorted_rows(result_df, "item", "label") == [
        (n, n // 10 * 10) for n in sorted(reference_components([*edges, (50, 51)]))
    ]


def test_centrality_converges_despite_oscillation_on_bipartite_graph(spark):
    edges = [(0, 1, 5.0), (0, 2, 1.0), (0, 3, 1.0), (7, 8, 100.0)]
    assert dict(
        collect_sorted_rows(centrality(make_links_df(spark, edges)), "item", "score")
    ) == pytest.approx(compute_exact_pagerank(edges), rel=0.001)


def test_item_centrality_matches_exact_pagerank(spark, small_warehouse):
    edges = fetch_warehouse_links(small_warehouse, "together")
    scores = items.item_centrality(spark, small_warehouse).collect()
    assert {row.item: row.score for row in scores} == pytest.approx(
        compute_exact_pagerank(edges), rel=0.001
    )
    assert sum(row.score for row in scores) == pytest.approx(1)
    assert {row.item: row.links for row in scores} == Counter(
        node for edge in edges for node in edge[:2]
    )
    assert sum(row.strength for row in scores) == 2 * sum(
        weight for *_, weight in edges
    )


def test_item_communities_are_connected_and_have_higher_modularity_than_categories(
    spark, medium_warehouse
):
    edges = fetch_warehouse_links(medium_warehouse, "together / either")
    labels, categories = {}, {}
    for item, community, category in items.item_communities(
        spark, medium_warehouse
    ).collect():
        labels[item], categories[item] = community, category or item
    internal_edges = [edge for edge in edges if labels[edge[0]] == labels[edge[1]]]
    assert labels == {
        item: item for edge in edges for item in edge[:2]
    } | reference_components(internal_edges)
    assert modularity(edges, labels) >= modularity(edges, categories) + 0.02


@pytest.mark.usefixtures("no_gathered_baskets")
def test_item_clusters_use_incremental_pair_counts(spark, small_warehouse):
    expected = sorted(fetch_sql_rows(small_warehouse, items_sql.ITEM_CLUSTERS))
    assert (
        expected
        and collect_sorted_rows(items.item_clusters(spark, small_warehouse)) == expected
    )


@pytest.mark.usefixtures("no_gathered_baskets")
def test_node_strengths_use_incremental_pair_counts(spark, tmp_path):
    lines = ["2 1"] * 5 + ["2 3"] * 7 + ["1 3"] * 4
    folder = write_warehouse(
        tmp_path,
        basket_lines=[
            (basket_id, 1, None, None, line) for basket_id, line in enumerate(lines)
        ],
    )
    strengths = collect_sorted_rows(
        items.item_centrality(spark, folder), "item", "links", "strength"
    )
    assert strengths == [(1, 1, 5), (2, 2, 12), (3, 1, 7)]
