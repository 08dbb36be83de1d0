"""Near-duplicate vectors by an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

A cosine of at least ``c`` is a distance of at most ``epsilon = sqrt(2 - 2c)`` between unit vectors. These are projected
on their leading principal axes, which can only bring them closer, and sorted by their cell in a grid of width epsilon.
The sorted sequence is joined with itself recursively, and two intervals whose bounding boxes lie more than epsilon
apart are skipped. The upper levels of that recursion are joins of boxes; from two blocks down it runs in a task.

The result is exact. The time saved depends on the data: where all directions vary alike, few boxes are far apart and
the work within a label approaches all pairs of blocks. It is still spread evenly, and links are never listed.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    forall,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from basketry.functions.thresholds import validate_positive
from basketry.llm.columns import with_batch_column
from basketry.llm.kernels.batches import to_list_array, find_run_starts
from basketry.llm.kernels.grid_join import Interval, join_intervals, normalize_vectors
from basketry.llm.skew import salted_lookup_join
from basketry.operators.graph import connected_components
from basketry.plans.lineage import materialize_table, run_with_metrics
from basketry.plans.ordering import with_position
from basketry.plans.sizing import get_max_partitions

_AXES = 8
# The axes are sought among this many leading components, which bounds their covariance matrix.
_WIDEST_PROJECTION = 1024
_FEWEST_BLOCK_ROWS, _BLOCK_VALUES = 2048, 4 << 20
_BRANCHING = 16
_ROUNDING_SLACK = 1e-6


def find_embedding_duplicate_groups(
    vectors: DataFrame, min_cosine: float = 0.93, block_rows: int | None = None
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Two rows are linked if they have the same label and length and a cosine of at least ``min_cosine``. ``n_links``
    counts direct links. A component is named by its smallest id, and that row is the one kept. ``block_rows`` never
    changes the result. By default blocks grow with the table, up to 32 MB, since larger ones are shuffled less often.

    A row links with nothing if its id or label is null, or its vector is null, empty or zero, or has a null or
    non-finite component. Equal vectors link with each other, repeated rows too. An empty table gives an empty result.
    """
    validate_positive("block_rows", block_rows)
    if not -1 <= min_cosine <= 1:
        raise ValueError(f"min_cosine must lie in [-1, 1], got {min_cosine}")
    content = struct(*(xxhash64(lit(seed), "label", "embedding") for seed in range(2)))
    keyed = vectors.select(col("vec_id").cast("bigint"), "label", "embedding")
    keyed = keyed.withColumn("content", when(_is_valid_embedding(), content))
    distinct = keyed.dropna(subset="content").groupBy(
        "content", "label", col("embedding").alias("vector")
    )
    distinct = distinct.agg(F.min("vec_id").alias("item"), count("*").alias("copies"))
    distinct, seen = run_with_metrics(
        distinct, materialize_table, rows=count("*"), width=F.max(size("vector"))
    )

    epsilon = math.sqrt(2 - 2 * min_cosine) + _ROUNDING_SLACK
    width = seen["width"] or 1
    share_of_a_task = seen["rows"] // (4 * get_max_partitions(vectors.sparkSession))
    block_rows = block_rows or min(
        max(_FEWEST_BLOCK_ROWS, share_of_a_task), -(-_BLOCK_VALUES // (width + _AXES))
    )
    blocks = _build_grid_blocks(
        distinct, min(width, _WIDEST_PROJECTION), epsilon, block_rows
    )
    pairs = nearby_blocks(blocks, math.ceil(seen["rows"] / block_rows), epsilon)
    for side in "ab":
        pairs = pairs.join(
            blocks.select(col("block").alias(side), col("rows").alias(f"rows_{side}")),
            side,
        )
    join = partial(_join_blocks, min_cosine=min_cosine, epsilon=epsilon)
    found = materialize_table(
        pairs.mapInArrow(join, "item bigint, links bigint, root bigint")
    )

    links = found.groupBy("item").agg(F.sum("links").alias("links"))
    components = connected_components(
        found.filter("item != root").selectExpr("item AS item_a", "root AS item_b")
    )
    results = (
        distinct.select("content", "item", "copies")
        .join(links, "item", "left")
        .join(components, "item", "left")
    )
    rows = salted_lookup_join(
        materialize_table(keyed.select("vec_id", "content")),
        results,
        "content",
        "vec_id",
    )
    component = coalesce("label", "item", "vec_id")
    return rows.select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce(col("copies") - 1, lit(0))).alias(
            "n_links"
        ),
        component.alias("component_id"),
        component.eqNullSafe(col("vec_id")).alias("kept"),
    )


def nearby_blocks(blocks: DataFrame, n_blocks: int, epsilon: float) -> DataFrame:
    """``a <= b``: the blocks that may hold a link, found by descending through ever shorter intervals of blocks."""
    pairs = blocks.sparkSession.range(1).select(
        col("id").alias("a"), col("id").alias("b")
    )
    span = 1
    while span < n_blocks:
        span *= _BRANCHING
    while span := span // _BRANCHING:
        boxes = blocks.groupBy(expr(f"block DIV {span}")).agg(_bounding_box(col("box")))
        for side in "ab":
            parts = sequence(col(side) * _BRANCHING, (col(side) + 1) * _BRANCHING - 1)
            pairs = pairs.withColumn(side, explode(parts)).join(
                boxes.toDF(side, f"box_{side}"), side
            )
        is_near = _is_candidate_block_pair(col("box_a"), col("box_b"), epsilon)
        pairs = pairs.filter((col("a") <= col("b")) & is_near).select("a", "b")
    return pairs


def _is_valid_embedding() -> Column:
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    has_direction = exists("embedding", lambda value: value != 0)
    return (
        col("vec_id").isNotNull() & col("label").isNotNull() & is_finite & has_direction
    )


def _build_grid_blocks(
    distinct: DataFrame, width: int, epsilon: float, block_rows: int
) -> DataFrame:
    """``block, rows, box``: the vectors in order of label, length and grid cell, cut into blocks."""
    axes = _compute_principal_axes(distinct, width)

    def project(vectors: pa.Array) -> pa.Array:
        return to_list_array(
            (normalize_vectors(vectors, width) @ axes).ravel(),
            np.full(len(vectors), _AXES),
        )

    projected = with_batch_column(
        distinct.drop("content"), "point", "array<double>", project, col("vector")
    )
    point = col("point")
    group = struct("label", size("vector").alias("length"))
    cells = [floor(point[axis] / epsilon) for axis in range(_AXES)]
    ordered = with_position(materialize_table(projected), [group, *cells, "item"])
    own_box = struct(
        group.alias("first"),
        group.alias("last"),
        point.alias("low"),
        point.alias("high"),
    )
    rows = sort_array(
        collect_list(struct("position", "item", "label", "copies", "point", "vector"))
    )
    blocks = ordered.groupBy(expr(f"position DIV {block_rows}").alias("block"))
    return materialize_table(
        blocks.agg(rows.alias("rows"), _bounding_box(own_box).alias("box"))
    )


def _compute_principal_axes(distinct: DataFrame, width: int) -> np.ndarray:
    """The directions in which all unit vectors vary most, as columns. Only their summed moments are collected."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            extended = np.column_stack(
                [normalize_vectors(batch["vector"], width), np.ones(len(batch))]
            )
            total += extended.T @ extended
        cells = np.flatnonzero(total)
        yield pa.record_batch({"cell": cells, "moment": total.ravel()[cells]})

    partial_sums = distinct.select("vector").mapInArrow(
        moments, "cell bigint, moment double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("moment").toArrow().columns
    total = np.bincount(cells.to_numpy(), sums.to_numpy(), (width + 1) ** 2).reshape(
        width + 1, -1
    )
    scatter = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) / max(
        1, total[-1, -1]
    )
    leading = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :_AXES]
    return np.pad(leading, [(0, 0), (0, _AXES - leading.shape[1])])


def _bounding_box(box: Column) -> Column:
    """An aggregate of boxes: their first and last group, and their extent on each axis."""
    return struct(
        F.min(box["first"]).alias("first"),
        F.max(box["last"]).alias("last"),
        array(*(F.min(box["low"][axis]) for axis in range(_AXES))).alias("low"),
        array(*(F.max(box["high"][axis]) for axis in range(_AXES))).alias("high"),
    )


def _is_candidate_block_pair(earlier: Column, later: Column, epsilon: float) -> Column:
    gaps = (
        greatest(
            lit(0.0),
            earlier["low"][axis] - later["high"][axis],
            later["low"][axis] - earlier["high"][axis],
        )
        for axis in range(_AXES)
    )
    return (earlier["last"] >= later["first"]) & (
        sum(gap**2 for gap in gaps) <= epsilon**2
    )


def _join_blocks(
    batches: Iterator[pa.RecordBatch], min_cosine: float, epsilon: float
) -> Iterator[pa.RecordBatch]:
    """For each pair of blocks and each vector with links there: their number, and one vector that it reaches."""
    for batch in batches:
        for a, b, rows_a, rows_b in zip(
            *(batch[name] for name in ("a", "b", "rows_a", "rows_b"))
        ):
            rows = (
                rows_a.values
                if a == b
                else pa.concat_arrays([rows_a.values, rows_b.values])
            )
            labels = rows.field("label").dictionary_encode().indices.to_numpy()
            bounds = [
                *find_run_starts(
                    labels, pc.list_value_length(rows.field("vector")).to_numpy()
                ).tolist(),
                len(rows),
            ]
            for start, end in zip(bounds, bounds[1:]):
                group, cut = rows[start:end], len(rows_a) - start
                if a == b and len(group) > 1:
                    intervals = Interval(0, len(group)), Interval(0, len(group))
                elif a != b and 0 < cut < len(group):
                    intervals = Interval(0, cut), Interval(cut, len(group))
                else:
                    continue
                links, roots = join_intervals(group, *intervals, min_cosine, epsilon)
                if links.any():
                    items = group.field("item")
                    yield pa.record_batch(
                        {"item": items, "links": links, "root": items.take(roots)}
                    ).filter(links > 0)
