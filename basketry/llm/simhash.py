"""Near-duplicate document detection using SimHash and bit-sliced comparison.

Fingerprints are deduplicated first, so exact duplicates collapse to one row. When the 64 bits are split into blocks,
two fingerprints within Hamming distance ``r`` differ in at most ``r`` blocks, so they share a bucket keyed on the
remaining blocks. Oversized buckets are split the same way on the bits not yet used in their key. No matching pair is
missed, and comparisons are limited to buckets of bounded size.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
)
from pyspark.sql.types import LongType

from basketry.functions.sets import array_literal
from basketry.llm.columns import with_batch_column
from basketry.llm.kernels.batches import find_run_starts, rebatch_by_group
from basketry.llm.kernels.bit_slices import find_hamming_pairs, majority_bits
from basketry.llm.kernels.forest import union_components
from basketry.llm.skew import salted_lookup_join
from basketry.llm.text import shingle_hashes, text_or_empty
from basketry.operators.graph import connected_components
from basketry.plans.lineage import materialize_table, run_with_metrics
from basketry.plans.sizing import prepare_lookup, broadcast_if_small, total_bytes

_BUCKET_COLUMNS = ["mask", "key"]


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint``, a signed integer of the bits set in over half of the text's shingle hashes."""

    def compute_simhash(hashes: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(hashes).to_numpy()
        return pa.array(
            majority_bits(hashes.flatten().to_numpy().view(np.uint64), lengths).view(
                np.int64
            )
        )

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    hashes = shingle_hashes(col("text"), shingle_words)
    return with_batch_column(
        texts, "fingerprint", "bigint", compute_simhash, hashes
    ).drop("text")


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each input row of ``doc_id, text``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Each connected component is
    identified by its smallest id. ``bucket_size`` bounds the work per task and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched normally. Long texts are not truncated. Duplicate
    rows are preserved. A row with a null id gets the component of its fingerprint, if any, but adds no edges.
    Empty input gives empty output.
    """
    if max_distance < 0 or bucket_size < 2**max_distance:
        raise ValueError(
            f"Need 0 <= max_distance <= log2(bucket_size), got {max_distance} and {bucket_size}"
        )
    fingerprints = materialize_table(compute_fingerprints(docs, shingle_words))
    unique_fingerprints = materialize_table(
        fingerprints.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("item"))
    )

    buckets = (
        _buckets(unique_fingerprints, max_distance, bucket_size)
        .repartition(*_BUCKET_COLUMNS)
        .sortWithinPartitions(*_BUCKET_COLUMNS, "item")
    )
    edges = buckets.mapInArrow(
        partial(_find_spanning_edges, radius=max_distance),
        "item_a bigint, item_b bigint",
    )
    components = unique_fingerprints.join(
        connected_components(materialize_table(edges)), "item", "left"
    ).select("fingerprint", coalesce("label", "item").alias("component_id"))
    return salted_lookup_join(fingerprints, components, "fingerprint", "doc_id").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Of each group of `simhash_groups`, keep the rows with the smallest id, with all their columns.

    Rows without an id stay.
    """
    duplicates = find_simhash_groups(docs, shingle_words, max_distance).filter(
        col("doc_id") != col("component_id")
    )
    duplicate_ids = prepare_lookup(duplicates.select("doc_id"))
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _buckets(
    unique_fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Replicate fingerprints into buckets of at most ``bucket_size`` so any two within ``radius`` bits share one."""
    pending, masks, n_blocks, completed = (
        unique_fingerprints.withColumn("mask", lit(0).cast("bigint")),
        [0],
        radius + 2,
        [],
    )
    while True:
        expanded_masks = [
            expanded
            for mask in masks
            for expanded in _expand_mask(mask, n_blocks, radius)
        ]
        fanout = len(expanded_masks) // len(masks)
        mask_position = array_position(array_literal(masks, LongType()), col("mask"))
        child_masks = F.slice(
            array_literal(expanded_masks, LongType()),
            (mask_position.cast("int") - 1) * fanout + 1,
            fanout,
        )
        bucketed = pending.withColumn("mask", explode(child_masks)).withColumn(
            "key", expr("mask & fingerprint")
        )
        oversized = (
            bucketed.groupBy(*_BUCKET_COLUMNS)
            .count()
            .filter(col("count") > bucket_size)
        )
        oversized, metrics = run_with_metrics(
            oversized,
            materialize_table,
            masks=collect_set("mask"),
            size=total_bytes(oversized),
        )
        if not metrics["masks"]:
            return reduce(DataFrame.unionByName, completed, bucketed)
        oversized = broadcast_if_small(oversized, metrics["size"])
        completed.append(bucketed.join(oversized, _BUCKET_COLUMNS, "left_anti"))
        pending, masks, n_blocks = (
            materialize_table(bucketed.join(oversized, _BUCKET_COLUMNS, "left_semi")),
            metrics["masks"],
            radius + 1,
        )


def _expand_mask(mask: int, n_blocks: int, radius: int) -> list[int]:
    """Split the mask's unset bits into blocks and extend it with each combination of all but ``radius`` blocks."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    block_masks = [
        sum(1 << bit for bit in unset_bits[block::n_blocks])
        for block in range(n_blocks)
    ]
    return [
        (mask + sum(selected) + 2**63) % 2**64 - 2**63
        for selected in combinations(block_masks, n_blocks - radius)
    ]


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that span the connected components within each bucket. Input must be sorted by bucket."""
    for batch in rebatch_by_group(batches, _BUCKET_COLUMNS):
        mask, key, fingerprint, item = (
            batch[name].to_numpy() for name in (*_BUCKET_COLUMNS, "fingerprint", "item")
        )
        bounds = np.append(find_run_starts(mask, key), len(batch))
        row_indices = np.arange(len(batch))
        pairs = find_hamming_pairs(
            fingerprint.view(np.uint64), np.repeat(bounds[1:], np.diff(bounds)), radius
        )
        roots = union_components(row_indices, *pairs)
        yield pa.record_batch({"item_a": item[roots], "item_b": item}).filter(
            roots != row_indices
        )
