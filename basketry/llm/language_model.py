"""A distributed n-gram language model that scales with its corpus and scores texts with a weighted backoff automaton.

The model uses interpolated absolute discounting with a discount of one::

    P(w | h) = (max(c(hw) - 1, 0) + (distinct successors of h) * P(w | h without its first word)) / c(h)
    P(w)     = (c(w) + 0.1) / (tokens + 0.1 * (distinct words + 1))

An n-gram seen once therefore needs no arc of its own. All others are stored in a table sharded by a 64-bit hash, and
the model is never collected or broadcast. During scoring, each block of texts requests its reachable states and arcs
from the shards, and a task traverses that part of the automaton.

Data sent from a block to a shard is pre-aggregated and shuffled as one row of compressed arrays. One row per n-gram
would take several times the size of the corpus. Counts are shuffled without their words: only a repeated n-gram needs
its context, which is recovered from one block that contains it (its witness). Blocks and shards are bucketed, so
neither is shuffled.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.pandas.types import from_arrow_schema

from basketry.functions.thresholds import validate_positive
from basketry.llm.kernels import ngrams, shards
from basketry.llm.kernels.automaton import BackoffAutomaton
from basketry.llm.kernels.batches import (
    to_list_array,
    lengths_to_offsets,
    release_memory,
    find_run_starts,
    rebatch_by_text_size,
)
from basketry.llm.kernels.routing import ShuffleHop, plan_shuffle_hops
from basketry.llm.text import text_or_empty
from basketry.plans.buckets import REQUIRE_ALL_CLUSTER_KEYS_SETTING, TaskBuckets
from basketry.plans.lanes import group_round_robin, choose_partition_count
from basketry.plans.lineage import materialize_table, run_with_metrics
from basketry.sources.files import Location, temporary_folder

_PSEUDOCOUNT = 0.1
# Requested key prefixes have this many more bits than are needed to index the model's n-grams. Replies include full
# keys, so the few false positives are never mistaken for the requested n-grams.
_SPARE_REQUEST_BITS = 5
_BITS_PER_HOP = 11
_TOKENS_AT_ONCE = 1 << 18
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SIZES_FILE = "_sizes.json"
_GOLDEN_SECTION = 0.618

_BLOCKS = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "is_learned": pa.list_(pa.bool_()),
        "lengths": pa.list_(pa.int64()),
        "learned_tokens": pa.int64(),
        "vocabulary": pa.binary(),
        "codes": pa.binary(),
    }
)
_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class Corpus:
    """A materialized table of tokenized text blocks with nearly contiguous IDs, reusable for fitting and scoring.

    IDs of blocks produced by the same task are ``stride`` apart, and every ID fits in ``block_bits`` bits.
    """

    blocks: DataFrame
    n_blocks: int
    learned_tokens: int
    buckets: TaskBuckets
    stride: int
    block_bits: int

    def scan(self) -> DataFrame:
        """Coalesce the blocks for a pass that needs no bucketing, avoiding a task per empty bucket."""
        return self.blocks.coalesce(max(1, self.n_blocks))

    def cogroup(self, rows: DataFrame, block_id: Column) -> PandasCogroupedOps:
        """Cogroup each block with the rows whose ``block_id`` matches it. Only ``rows`` is shuffled."""
        bucket_key = _compute_block_id(
            col("block") % self.stride, expr(f"block DIV {self.stride}"), self.buckets
        )
        inputs = self.blocks, rows.withColumn("block", block_id)
        grouped_blocks, grouped_rows = (
            self.buckets.grouped(df, "block", bucket_key) for df in inputs
        )
        return grouped_blocks.cogroup(grouped_rows)


def tokenize(
    docs: DataFrame, learn_from: Column | bool = True, block_bytes: int = 16 << 20
) -> Corpus:
    """Tokenize the full text of each ``doc_id, text`` row. Rows where ``learn_from`` is true form the training set.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. A null or empty text
    yields only the end token. ``block_bytes`` limits memory per task and never affects results.
    """

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch_by_text_size(batches, block_bytes):
            vocabulary, codes, lengths = ngrams.tokenize_block(block["text"])
            lists = [
                to_list_array(column, [len(block)])
                for column in (block["doc_id"], block["is_learned"], lengths)
            ]
            n_training_tokens = lengths @ np.asarray(block["is_learned"])
            yield pa.record_batch(
                [*lists, [n_training_tokens], [vocabulary], [codes]], schema=_BLOCKS
            )
        release_memory()

    is_training = lit(learn_from).eqNullSafe(True).alias("is_learned")
    rows = docs.select(col("doc_id").cast("bigint"), is_training, text_or_empty())
    blocks = rows.mapInArrow(tokenize_partition, from_arrow_schema(_BLOCKS))
    blocks = blocks.withColumns(
        {"task": spark_partition_id(), "turn": monotonically_increasing_id() % 2**32}
    )
    metric_exprs = {
        "blocks": count("*"),
        "learned_tokens": _total("learned_tokens"),
        "last_task": F.max("task"),
    }
    buckets = TaskBuckets(docs.sparkSession)
    write_bucketed = partial(
        buckets.store, place=_compute_block_id(col("task"), col("turn"), buckets)
    )
    blocks, metrics = run_with_metrics(
        blocks, write_bucketed, last_turn=F.max("turn"), **metric_exprs
    )
    # An odd stride assigns a task's consecutive blocks to different scoring passes.
    stride = ((metrics["last_task"] or 0) + 1) | 1
    block_bits = (((metrics["last_turn"] or 0) + 1) * stride).bit_length()
    blocks = blocks.withColumn("block", col("turn") * stride + col("task")).drop(
        "task", "turn"
    )
    return Corpus(
        blocks,
        metrics["blocks"],
        metrics["learned_tokens"],
        buckets,
        stride,
        block_bits,
    )


@dataclass(frozen=True)
class BackoffModel:
    """An n-gram table with one row per shard, and the metadata needed to read it."""

    table: DataFrame
    order: int
    shard_bits: int
    n_tokens: int
    n_words: int
    n_ngrams: int
    buckets: TaskBuckets

    def save(self, path: str) -> None:
        """Write the model to a new directory."""

        def write_model(output_dir: str) -> None:
            self.table.drop("bucket").write.parquet(output_dir)
            metadata = {
                name: value
                for name, value in vars(self).items()
                if name not in ("table", "buckets")
            }
            (Location(self.table.sparkSession, output_dir) / _SIZES_FILE).write_json(
                metadata
            )

        Location(self.table.sparkSession, path).publish(write_model)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BackoffModel":
        """Load a saved model."""
        metadata = (Location(spark, path) / _SIZES_FILE).read_json()
        table = spark.read.schema(shards.ENTRY_SCHEMA).parquet(path)
        return cls(
            table, buckets=TaskBuckets(spark, 1 << metadata["shard_bits"]), **metadata
        )

    def score(self, corpus: Corpus, n_passes: int = 2) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score`` for every corpus row, used in training or not.

        ``score`` is the log10 probability of the full text, and ``base_score`` is the same using only unigrams.
        ``n_known`` counts the tokens seen in training. Null IDs and duplicate rows are scored like any other, and
        empty input gives an empty result.

        Blocks are scored in ``n_passes`` passes. More passes reduce peak disk usage, but each one reads the model,
        and also shuffles it if it came from `load`.
        """
        validate_positive("waves", n_passes)
        scores = []
        with _with_shuffle_cleanup(self.table.sparkSession), _with_bucketed_joins(
            self.table.sparkSession
        ):
            for pass_idx in range(n_passes):
                subset = replace(
                    corpus,
                    blocks=corpus.blocks.where(col("block") % n_passes == pass_idx),
                )
                replies = self._reachable(
                    subset.scan().withColumn("block", expr(f"block DIV {n_passes}"))
                )
                scores.append(
                    materialize_table(
                        self._scored(
                            subset.cogroup(replies, col("asker") * n_passes + pass_idx)
                        )
                    )
                )
        return reduce(DataFrame.union, scores)

    def _scored(self, cogrouped: PandasCogroupedOps) -> DataFrame:
        order = self.order
        unigram_total = self.n_tokens + _PSEUDOCOUNT * (self.n_words + 1)
        return cogrouped.applyInArrow(
            lambda block, replies: _scores(block, replies, order, unigram_total),
            _SCORES,
        )

    def _reachable(self, blocks: DataFrame) -> DataFrame:
        """Fetch the model entries each block may need. Requests are routed hop by hop; replies take the reverse route."""
        first_hop, *remaining_hops = plan_shuffle_hops(self.shard_bits, _BITS_PER_HOP)
        shift = 64 - max(
            self.n_ngrams.bit_length() + _SPARE_REQUEST_BITS, self.shard_bits
        )
        build_requests = partial(
            shards.request_block, order=self.order, shift=shift, hop=first_hop
        )
        requests = [_map_blocks(blocks, build_requests, shards.REQUEST_SCHEMA)]
        for hop in remaining_hops:
            requests.append(
                _map_shards(
                    requests[-1],
                    partial(shards.relay_requests, shift=shift),
                    hop,
                    shards.REQUEST_SCHEMA,
                )
            )

        def lookup_entries(entries: pa.Table, shard_requests: pa.Table) -> pa.Table:
            return pa.Table.from_pylist(
                shards.build_replies(entries, shard_requests, shift)
            )

        def group_by_shard(rows: DataFrame, id_col: str) -> GroupedData:
            return self.buckets.grouped(rows, id_col, col(id_col))

        replies = self.table.withColumnRenamed("shard", "asker")
        for hop_requests in reversed(requests):
            replies = (
                group_by_shard(replies, "asker")
                .cogroup(group_by_shard(hop_requests, "shard"))
                .applyInArrow(lookup_entries, shards.REPLY_SCHEMA)
            )
        return replies


def fit_language_model(
    corpus: Corpus, order: int = 3, shard_tokens: int = 2_000_000
) -> BackoffModel:
    """Fit a model by counting all n-grams of up to ``order`` tokens in the training texts, including duplicate rows.

    ``shard_tokens`` limits memory per task and never affects scores. A model fitted on an empty table has an empty
    vocabulary and assigns probability 1 to the unknown word.
    """
    validate_positive("order", order)
    spark = corpus.blocks.sparkSession
    shard_bits = (
        choose_partition_count(spark, corpus.learned_tokens, shard_tokens) - 1
    ).bit_length()
    route = plan_shuffle_hops(shard_bits, _BITS_PER_HOP)
    return_route = plan_shuffle_hops(corpus.block_bits, _BITS_PER_HOP)
    with temporary_folder(spark) as tmp_dir, _with_shuffle_cleanup(
        spark
    ), _with_bucketed_joins(spark):
        for length in range(order, 1, -1):
            counts = _counts(corpus.scan(), length, route)
            repeated_ngrams = _map_shards(
                counts, shards.return_repeated, return_route[0], shards.COUNT_SCHEMA
            )
            repeated_ngrams.write.parquet(f"{tmp_dir}/repeated", "append")
        unigrams = _map_shards(
            _counts(corpus.scan(), 1, route),
            shards.entries_of_counts,
            route[0],
            shards.ENTRY_SCHEMA,
        )
        _, vocab_metrics = run_with_metrics(
            unigrams,
            lambda rows: rows.write.parquet(f"{tmp_dir}/words"),
            size=_total("size"),
        )

        entries = spark.read.schema(shards.ENTRY_SCHEMA).parquet(f"{tmp_dir}/words")
        if order > 1:
            repeated_ngrams = spark.read.schema(shards.COUNT_SCHEMA).parquet(
                f"{tmp_dir}/repeated"
            )
            entries = entries.union(
                _entries(corpus, repeated_ngrams, order, return_route, route[0])
            )
        for hop in [*route[1:], route[-1]]:
            entries = _map_shards(
                entries, shards.relay_entries, hop, shards.ENTRY_SCHEMA
            )
        buckets = TaskBuckets(spark, 1 << shard_bits)
        table, model_metrics = run_with_metrics(
            entries, partial(buckets.store, place=col("shard")), size=_total("size")
        )
    return BackoffModel(
        table,
        order,
        shard_bits,
        corpus.learned_tokens,
        vocab_metrics["size"],
        model_metrics["size"],
        buckets,
    )


def _counts(blocks: DataFrame, length: int, route: list[ShuffleHop]) -> DataFrame:
    """Count n-grams of the given length and route the partial counts up to the final hop to their shards."""
    count_ngrams = partial(shards.count_block, length=length, hop=route[0])
    counts = _map_blocks(blocks, count_ngrams, shards.COUNT_SCHEMA, only_learned=True)
    for hop in route[1:]:
        counts = _map_shards(counts, shards.relay_counts, hop, shards.COUNT_SCHEMA)
    return counts


def _entries(
    corpus: Corpus,
    repeated_ngrams: DataFrame,
    order: int,
    return_route: list[ShuffleHop],
    first: ShuffleHop,
) -> DataFrame:
    """Build model entries for repeated n-grams at their witness blocks, partitioned for the first hop to the shards."""

    def build_block_entries(block: pa.Table, rows: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return pa.table({})
        release_memory()
        labels = ngrams.decode_token_hashes(
            block["vocabulary"][0].as_py(), block["codes"][0].as_py()
        )
        return pa.Table.from_pylist(
            shards.build_entries_from_counts(labels, rows, order, first)
        )

    for hop in return_route[1:]:
        repeated_ngrams = _map_shards(
            repeated_ngrams, shards.return_repeated, hop, shards.COUNT_SCHEMA
        )
    return corpus.cogroup(repeated_ngrams, col("shard")).applyInArrow(
        build_block_entries, shards.ENTRY_SCHEMA
    )


def _compute_block_id(task: Column, turn: Column, buckets: TaskBuckets) -> Column:
    """Assign a task's blocks to buckets in pairs. A golden-ratio step spreads the pairs for any number of tasks."""
    return task + floor(turn / 2) * (buckets.size * _GOLDEN_SECTION)


def _map_blocks(
    blocks: DataFrame,
    build_rows: Callable[[int, np.ndarray], list[dict]],
    schema: str,
    only_learned: bool = False,
) -> DataFrame:
    """Call ``build_rows`` with each block's ID and token labels (hashes)."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            release_memory()
            labels = ngrams.decode_token_hashes(
                block["vocabulary"].as_py(), block["codes"].as_py()
            )
            if only_learned:
                labels = labels[
                    np.repeat(
                        np.asarray(block["is_learned"].values), block["lengths"].values
                    )
                ]
            if rows := build_rows(block["block"].as_py(), labels):
                yield pa.RecordBatch.from_pylist(rows)

    return blocks.drop("doc_ids").mapInArrow(map_partition, schema)


def _map_shards(
    rows: DataFrame, build_rows: Callable[..., list[dict]], hop: ShuffleHop, schema: str
) -> DataFrame:
    """Group rows by shard and call ``build_rows`` on each group to produce the rows for the given hop."""

    def map_shard(shard_rows: pa.Table) -> pa.Table:
        release_memory()
        return pa.Table.from_pylist(build_rows(shard_rows, hop=hop))

    return _by(rows, "shard", 1 << hop.shard_bits).applyInArrow(map_shard, schema)


def _by(df: DataFrame, id_col: str, groups: int) -> GroupedData:
    return group_round_robin(df.toDF(*df.columns), [], [id_col], col(id_col), groups)


def _scores(
    block: pa.Table, replies: pa.Table, order: int, unigram_total: float
) -> pa.Table:
    """Score a block's texts in small batches, so that only the automaton's memory usage scales with block size."""
    release_memory()
    automaton = BackoffAutomaton(
        *shards.merge_sorted_entries(replies), order, _PSEUDOCOUNT, unigram_total
    )
    block_labels = ngrams.decode_token_hashes(
        block["vocabulary"][0].as_py(), block["codes"][0].as_py()
    )
    lengths = block["lengths"][0].values
    offsets = lengths_to_offsets(lengths.to_numpy())
    sums = []
    for start, end in pairwise(
        [*find_run_starts(offsets[:-1] // _TOKENS_AT_ONCE), len(lengths)]
    ):
        labels = block_labels[offsets[start] : offsets[end]]
        token_metrics = *automaton.wire(labels), automaton.traverse(labels)
        sums.append(
            [
                np.add.reduceat(values, offsets[start:end] - offsets[start])
                for values in token_metrics
            ]
        )
    columns = [block["doc_ids"][0].values, lengths, *map(np.concatenate, zip(*sums))]
    return pa.table(columns, ["doc_id", "n_tokens", "n_known", "base_score", "score"])


def _total(name: str) -> Column:
    return coalesce(F.sum(name), lit(0))


def _with_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Have Spark delete shuffle files as soon as each table write completes, rather than at garbage collection."""
    return _with_setting(spark, _CLEANUP_SETTING, "true")


def _with_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    return _with_setting(spark, REQUIRE_ALL_CLUSTER_KEYS_SETTING, "false")


@contextmanager
def _with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
