"""Algorithms on the co-purchase graph. Undirected edges are rows of ``item_a, item_b`` and, where needed, ``weight``.

Each iteration runs joins and aggregations over the edges and materializes the result as a table.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, least, lit, struct, when, xxhash64

from basketry.operators.pairs import symmetrize_links
from basketry.plans.lineage import counted, materialize_table, run_with_metrics
from basketry.plans.sizing import prepare_lookup, broadcast_if_small, total_bytes

_ITERATIONS_PER_CONVERGENCE_CHECK = 7
_MIN_EDGES_PER_TASK = 10_000


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked item's connected component as ``item, label, size``, labelled by its smallest item.

    Uses randomized contraction: each node merges into the minimum of itself and its neighbours under a new hash order.
    This shrinks the graph, and the task count with it, by a constant factor per iteration, whereas label propagation
    needs as many iterations as the graph's diameter
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, n_edges = counted(
        symmetrize_links(links.select("item_a", "item_b")), materialize_table
    )
    mappings = []
    for seed in count():
        n_partitions = 1 + n_edges // _MIN_EDGES_PER_TASK
        min_node = least(
            *(
                struct(xxhash64(col, lit(seed)), F.col(col).alias("node"))
                for col in edges.columns
            )
        )
        mapping = (
            edges.groupBy("item")
            .agg(F.min(min_node)["node"].alias("label"))
            .coalesce(n_partitions)
        )
        mapping, metrics = run_with_metrics(
            mapping, materialize_table, size=total_bytes(mapping)
        )
        mappings.append(mapping)
        contracted = _relabel_edges(
            edges, broadcast_if_small(mapping, metrics["size"])
        ).filter(F.col("item") != F.col("neighbour"))
        edges, n_edges = counted(
            contracted.distinct().coalesce(n_partitions), materialize_table
        )
        if not n_edges:
            break
    return _resolve_final_labels(mappings)


def communities(links: DataFrame) -> DataFrame:
    """Return communities with high weighted modularity as ``item, label, size``, labelled by their smallest item.

    Each community targets the neighbour with the largest modularity gain. Mutual targets merge, and a community that
    no other targets merges into its own target. Merges follow edges, so communities stay connected. This repeats on
    the contracted graph until modularity stops improving.
    """
    edges = symmetrize_links(links.select("item_a", "item_b", "weight"))
    edges, edge_metrics = run_with_metrics(
        edges, materialize_table, weight=F.sum("weight")
    )
    total_weight = edge_metrics["weight"] or 1.0
    is_self_loop = F.col("item") == F.col("neighbour")
    modularity = F.sum(
        coalesce("inside", lit(0)) / total_weight
        - (F.col("degree") / total_weight) ** 2
    )

    mappings, best_modularity = [], None
    while True:
        nodes = edges.groupBy("item").agg(
            F.sum("weight").alias("degree"),
            F.sum(when(is_self_loop, F.col("weight"))).alias("inside"),
        )
        nodes, node_metrics = run_with_metrics(
            nodes, materialize_table, size=total_bytes(nodes), modularity=modularity
        )
        if mappings and node_metrics["modularity"] <= best_modularity:
            return _resolve_final_labels(
                [*mappings[:-1], mappings[-1].withColumn("label", F.col("item"))]
            )
        best_modularity = node_metrics["modularity"]

        mapping = _select_best_merges(
            edges.filter(~is_self_loop),
            nodes.drop("inside"),
            node_metrics["size"],
            total_weight,
        )
        mapping, merge_metrics = run_with_metrics(
            mapping, materialize_table, made=count_if(F.col("item") != F.col("label"))
        )
        mappings.append(mapping)
        if not merge_metrics["made"]:
            return _resolve_final_labels(mappings)
        contracted = _relabel_edges(
            edges, broadcast_if_small(mapping, node_metrics["size"])
        ).groupBy("item", "neighbour")
        edges = materialize_table(contracted.agg(F.sum("weight").alias("weight")))


def centrality(
    links: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute weighted PageRank as ``item, links, strength, score``, with a relative error of at most ``tolerance``.

    Iteration stops once no score changes by more than ``tolerance`` times the restart probability
    ``(1 - damping) / items``. All later changes then sum to at most ``tolerance`` times the score itself.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            f"damping must lie in [0, 1) and tolerance be positive, got {damping} and {tolerance}"
        )
    edges = materialize_table(
        symmetrize_links(links.select("item_a", "item_b", "weight"))
    )
    nodes = edges.groupBy("item").agg(
        F.count("*").alias("links"), F.sum("weight").alias("strength")
    )
    metric_exprs = {
        "items": F.count("*"),
        "strength": F.sum("strength"),
        "size": total_bytes(nodes),
    }
    nodes, metrics = run_with_metrics(nodes, materialize_table, **metric_exprs)
    restart_prob = (1 - damping) / max(metrics["items"], 1)

    # Zero-weight self-loops carry each item's previous score through an iteration.
    transitions = edges.join(nodes, "item").select(
        "item", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
    )
    transitions = materialize_table(
        transitions.union(nodes.select("item", "item", lit(0.0))).hint("rebalance")
    )
    score = (restart_prob + damping * F.sum(F.col("score") * F.col("share"))).alias(
        "score"
    )
    previous_score = F.max(
        when(F.col("item") == F.col("neighbour"), F.col("score"))
    ).alias("previous")

    scores = nodes.select(
        "item",
        (restart_prob + damping * F.col("strength") / (metrics["strength"] or 1)).alias(
            "score"
        ),
    )
    while True:
        for _ in range(_ITERATIONS_PER_CONVERGENCE_CHECK):
            contributions = transitions.join(
                broadcast_if_small(scores.select("item", "score"), metrics["size"]),
                "item",
            )
            scores = contributions.groupBy(F.col("neighbour").alias("item")).agg(
                score, previous_score
            )
        scores, convergence = run_with_metrics(
            scores,
            materialize_table,
            move=F.max(F.abs(F.col("score") - F.col("previous"))),
        )
        if (convergence["move"] or 0) <= tolerance * restart_prob:
            return nodes.join(scores.drop("previous"), "item")


def _select_best_merges(
    edges: DataFrame, degrees: DataFrame, size_bytes: int, total_weight: float
) -> DataFrame:
    """Return ``item, label``, mapping each community to the one it belongs to after this iteration."""
    degree_lookup = broadcast_if_small(degrees, size_bytes)
    gain = F.col("weight") - F.col("degree") * F.col("neighbour_degree") / total_weight
    # Cast to single precision so both directions of an edge compare equal despite different summation orders.
    sort_key = struct((-gain).cast("float"), "neighbour")
    targets = materialize_table(
        edges.join(degree_lookup, "item")
        .join(degree_lookup.toDF("neighbour", "neighbour_degree"), "neighbour")
        .filter(gain > 0)
        .groupBy("item")
        .agg(F.min(sort_key)["neighbour"].alias("pick"))
    )
    paths = targets.join(targets.toDF("pick", "second"), "pick").join(
        targets.toDF("second", "third"), "second"
    )
    targeted = targets.select(
        F.col("pick").alias("item"), lit(True).alias("picked")
    ).distinct()

    item, target, second_hop, third_hop = map(
        F.col, ("item", "pick", "second", "third")
    )
    target_label = when(third_hop == target, least(target, second_hop)).otherwise(
        target
    )
    label = coalesce(
        when((second_hop == item) | F.col("picked").isNull(), target_label), item
    )
    return (
        degrees.join(paths, "item", "left")
        .join(targeted, "item", "left")
        .select(item, label.alias("label"))
    )


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their new labels."""
    for col in ("item", "neighbour"):
        edges = (
            edges.join(mapping.toDF(col, "label"), col)
            .withColumn(col, F.col("label"))
            .select(edges.columns)
        )
    return edges


def _resolve_final_labels(mappings: list[DataFrame]) -> DataFrame:
    """Resolve each item in the first mapping to its final label by composing the mappings, smallest first."""

    def compose_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = earlier.join(later.toDF("label", "final"), "label", "left")
        return joined.select("item", coalesce("final", "label").alias("label"))

    members = materialize_table(
        reduce(compose_mappings, reversed(mappings)).toDF("item", "group")
    )
    groups = members.groupBy("group").agg(
        F.min("item").alias("label"), F.count("*").alias("size")
    )
    return members.join(prepare_lookup(groups), "group").drop("group")
