"""Best-fit packing of tokenized documents into training sequences, planned from a histogram of chunk lengths.

Only the histogram (at most one row per possible length) is collected to the driver. The plan assigns a slot to the
n-th chunk of each length, and chunks are joined to their slots on length and rank within that length.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from basketry.functions.thresholds import validate_positive
from basketry.kernels.arrays import concat_ranges
from basketry.llm.kernels.batches import (
    pack_token_ids,
    release_memory,
    rebatch_by_text_size,
)
from basketry.llm.kernels.best_fit import SlotRange, plan_slots
from basketry.llm.kernels.wordwise import WordwiseEncoder
from basketry.llm.text import text_or_empty
from basketry.plans.lanes import hash_partition_id
from basketry.plans.lineage import materialize_table
from basketry.plans.sizing import (
    prepare_lookup,
    broadcast_if_small,
    get_max_partitions,
    create_local_df,
)

_BLOCK_BYTES = 32 << 20


def split_into_chunks(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 4096
) -> DataFrame:
    """Tokenize each ``doc_id, text`` row, append ``end_id`` and return ``doc_id, piece, start, length, ids`` chunks.

    Only documents longer than ``capacity`` tokens are split, into full chunks plus a remainder. ``ids`` holds
    little-endian unsigned 32-bit integers. ``tokenizer_path`` points to a JSON file in the ``tokenizers`` format.

    A null or empty text yields only the end token. Every row is treated as a document, even if its ID is null or
    duplicated. Empty input produces no chunks.
    """
    validate_positive("capacity", capacity)
    encoders = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    chunk_partition = partial(
        _tokenize_and_chunk, encoders=encoders, end_id=end_id, capacity=capacity
    )
    rows = docs.select(col("doc_id").cast("bigint"), text_or_empty())
    return rows.mapInArrow(
        chunk_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack(chunks: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``doc_id, piece, length`` rows using best-fit decreasing bin packing.

    Sequences are numbered from 0 and filled without gaps. Ties in length are broken by ``doc_id`` and ``piece``, in
    a deterministic pseudo-random order. Duplicate rows and null IDs each take a slot; empty input takes none. Rows
    whose length is null or outside 1 to ``capacity`` are left unassigned, with both columns null. Existing
    ``sequence_id`` and ``offset`` columns are replaced, and all other columns pass through.
    """
    validate_positive("capacity", capacity)
    spark = chunks.sparkSession
    length = col("length")
    salted_df = materialize_table(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            when(length.between(1, capacity), length).otherwise(0).alias("length"),
            hash_partition_id(
                struct("doc_id", "piece"), get_max_partitions(spark)
            ).alias("lane"),
        )
    )
    # Lengths can be heavily skewed, so rank chunks within each salt (`lane`) and add the counts of preceding salts.
    salt_counts = materialize_table(salted_df.groupBy("length", "lane").count())
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    local_rank = (
        row_number().over(
            Window.partitionBy("length", "lane").orderBy("row.doc_id", "row.piece")
        )
        - 1
    )
    ranked_df = salted_df.withColumn("place", local_rank).join(
        prepare_lookup(salt_counts.withColumn("before", rank_offset)),
        ["length", "lane"],
    )

    histogram = dict(
        salt_counts.filter(length > 0).groupBy("length").sum("count").collect()
    )
    plan = list(plan_slots(histogram, capacity))
    slots = create_local_df(
        spark, plan, ", ".join(f"{name} bigint" for name in SlotRange._fields)
    )
    slots = broadcast_if_small(
        slots.withColumnRenamed("length", "slot_length"),
        16 * len(SlotRange._fields) * len(plan),
    )

    rank = col("before") + col("place")
    join_condition = (
        (length == col("slot_length"))
        & (rank >= col("first_rank"))
        & (rank < col("end_rank"))
    )
    slot_idx = rank - col("first_rank")
    return ranked_df.join(slots, join_condition, "left").select(
        "row.*",
        (
            col("first_sequence") + call_function("div", slot_idx, col("per_sequence"))
        ).alias("sequence_id"),
        (col("first_offset") + slot_idx % col("per_sequence") * length).alias("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed chunks into ``sequence_id, doc_ids, offsets, ids`` rows, with each chunk's start offset."""
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    sequences = (
        packed_df.filter(col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_chunks)
    )
    return sequences.select(
        "sequence_id",
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
    )


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], encoders: Broadcast, end_id: int, capacity: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition's documents and split them into chunks.

    Workers keep their copy of a broadcast between tasks, so the encoder is built once per worker and cached there.
    """
    for block in rebatch_by_text_size(batches, _BLOCK_BYTES):
        if "warm" not in encoders.value:
            encoders.value["warm"] = WordwiseEncoder(encoders.value["definition"])
        doc_ids = block["doc_id"]
        for ids, lengths in encoders.value["warm"].encode(block["text"]):
            yield _build_chunk_batch(
                doc_ids,
                np.insert(ids, np.cumsum(lengths), end_id),
                lengths.astype(np.int64) + 1,
                capacity,
            )
            doc_ids = doc_ids[len(lengths) :]
        release_memory()


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_chunks = -(-lengths // capacity)
    doc_idx = np.repeat(np.arange(len(lengths)), n_chunks)
    chunk_idx = concat_ranges(np.zeros_like(n_chunks), n_chunks)
    sizes = np.minimum(lengths[doc_idx] - chunk_idx * capacity, capacity)
    return pa.record_batch(
        [
            doc_ids.take(doc_idx),
            chunk_idx.astype(np.int32),
            chunk_idx * capacity,
            sizes,
            pack_token_ids(ids, sizes),
        ],
        ["doc_id", "piece", "start", "length", "ids"],
    )
