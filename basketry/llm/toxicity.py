"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled non-toxic text.

Spark draws bounded positive and unlabelled samples and selects the word stems that distinguish the positives. NumPy
then fits their weights by minimizing the non-negative PU risk. Scoring is one pass over the corpus, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    xxhash64,
)

from basketry.llm.columns import unique_column_name, with_batch_column
from basketry.llm.kernels.batches import rebatch_by_text_size, split_array_by_bytes
from basketry.llm.kernels.positive_unlabelled import sigmoid, train
from basketry.llm.kernels.stems import SparseMatrix, StemCounts
from basketry.llm.text import text_or_empty
from basketry.plans.lineage import materialize_table, run_with_metrics
from basketry.plans.ordering import top_k_per_group

TOXICITY_THRESHOLD = 0.5
_BLOCK_BYTES = 8 << 20
_MAX_CANDIDATE_STEMS = 50_000
_VOTES_PER_TEXT = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with one weight per stem and a bias term."""

    stems: tuple[str, ...]
    weights: tuple[float, ...]
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, score, predicted`` for each row of ``doc_id, text``. Scores from 0.5 to 1 predict toxic.

        Long texts are not truncated. Null or empty text gets the same score as text with no known stems. Rows are
        scored independently, so null ids and duplicate rows are preserved and empty input gives empty output.
        """
        scored = with_batch_column(
            docs.select("doc_id", "text"),
            "score",
            "double",
            self._scores,
            text_or_empty(),
        )
        return scored.select(
            "doc_id",
            "score",
            (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Drop the rows that `score` classifies as toxic, preserving all columns."""
        score_col = unique_column_name(docs, "score")
        scored = with_batch_column(
            docs, score_col, "double", self._scores, text_or_empty()
        )
        return scored.filter(col(score_col) < TOXICITY_THRESHOLD).drop(score_col)

    def _scores(self, texts: pa.Array) -> pa.Array:
        stems = pa.array(self.stems, pa.string())
        weights = np.array(self.weights)
        margins = [np.zeros(0)]
        for chunk in split_array_by_bytes(texts, _BLOCK_BYTES):
            margins.append(StemCounts(chunk).features(stems).times(weights) + self.bias)
        return pa.array(sigmoid(np.concatenate(margins)))


def fit_toxicity_model(
    docs: DataFrame,
    positives: DataFrame,
    prior: float,
    max_positives: int = 5_000,
    max_unlabelled: int = 20_000,
    max_stems: int = 512,
) -> ToxicityModel:
    """Fit a model from ``doc_id, text``, the toxic ids in ``positives`` and the overall toxic fraction ``prior``.

    Up to ``max_positives`` positives and ``max_unlabelled`` documents from the full corpus are sampled by id hash.
    Only their feature values for at most ``max_stems`` stems are collected to the driver. Texts are deduplicated,
    and rows with a null id are excluded. With no positives, or a prior of 0, every score is 0.
    """
    if not 0 <= prior <= 1 or min(max_positives, max_unlabelled, max_stems) < 1:
        raise ValueError("prior must lie in [0, 1] and the bounds must be positive")
    sample, counts = run_with_metrics(
        _sample_training_data(docs, positives, max_positives, max_unlabelled),
        materialize_table,
        confirmed=count_if("confirmed"),
        unlabelled=count_if(~col("confirmed")),
    )
    if not counts["confirmed"] or not prior:
        return ToxicityModel((), (), -np.inf)
    stems = _select_stems_by_vote(
        sample,
        _find_enriched_stems(sample, counts["confirmed"], counts["unlabelled"], prior),
        max_stems,
    )

    examples = sample.select("example", "confirmed").toArrow().sort_by("example")
    entries = (
        _entries(sample, stems)
        .toArrow()
        .sort_by([("example", "ascending"), ("stem", "ascending")])
    )
    row_indices = np.searchsorted(
        examples["example"].to_numpy(), entries["example"].to_numpy()
    )
    features = SparseMatrix(
        row_indices,
        entries["stem"].to_numpy(),
        entries["value"].to_numpy(),
        len(examples),
    )
    weights, bias = train(features, len(stems), examples["confirmed"].to_numpy(), prior)
    return ToxicityModel(tuple(stems), tuple(weights.tolist()), bias)


def _sample_training_data(
    docs: DataFrame, positives: DataFrame, max_positives: int, max_unlabelled: int
) -> DataFrame:
    """Return the positive and unlabelled samples as ``text, confirmed, example``, keyed by ``example``."""

    def sample_ids(df: DataFrame, size: int, is_positive: bool) -> DataFrame:
        ids = (
            df.select("doc_id")
            .dropna()
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(size)
        )
        return ids.withColumn("confirmed", lit(is_positive))

    selected_ids = sample_ids(positives, max_positives, True).union(
        sample_ids(docs, max_unlabelled, False)
    )
    texts = (
        docs.select("doc_id", text_or_empty())
        .join(broadcast(selected_ids), "doc_id")
        .select("text", "confirmed")
    )
    return texts.distinct().withColumn("example", xxhash64("text", "confirmed"))


def _find_enriched_stems(
    sample: DataFrame, n_positives: int, n_unlabelled: int, prior: float
) -> dict[str, float]:
    """Return the stems overrepresented in positive texts, mapped to their divergence between the two samples."""
    frequencies = sample.mapInArrow(
        _stem_frequencies, "stem string, confirmed bigint, unlabelled bigint"
    )
    totals = frequencies.groupBy("stem").agg(
        *(F.sum(name).alias(name) for name in ("confirmed", "unlabelled"))
    )
    toxic_rate = col("confirmed") / n_positives
    overall_rate = greatest(
        (col("unlabelled") + 1) / (n_unlabelled + 1), prior * toxic_rate
    )
    scaled_clean_rate = overall_rate - prior * toxic_rate
    enriched = totals.filter(
        (col("confirmed") > 1) & ((1 - prior) * toxic_rate > 2 * scaled_clean_rate)
    )
    divergence = toxic_rate * log(toxic_rate / overall_rate) - toxic_rate + overall_rate
    ranked_stems = enriched.select("stem", divergence.alias("merit")).orderBy(
        desc("merit"), "stem"
    )
    return dict(ranked_stems.take(_MAX_CANDIDATE_STEMS))


def _select_stems_by_vote(
    sample: DataFrame, stem_scores: dict[str, float], max_stems: int
) -> list[str]:
    """Select stems by top-k voting per positive text, so a heavily duplicated text cannot dominate the selection."""
    candidates = list(stem_scores)
    entries = _entries(
        sample.filter("confirmed"), candidates, np.array(list(stem_scores.values()))
    )
    votes = (
        top_k_per_group(entries, ["example"], [desc("value"), "stem"], _VOTES_PER_TEXT)
        .groupBy("stem")
        .count()
    )
    return [
        candidates[row.stem]
        for row in votes.orderBy(desc("count"), "stem").take(max_stems)
    ]


def _stem_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
        for is_positive in (True, False):
            texts = batch["text"].filter(pc.equal(batch["confirmed"], is_positive))
            for stems, counts in StemCounts(texts).document_frequencies():
                yield pa.record_batch(
                    {
                        "stem": stems,
                        "confirmed": counts * is_positive,
                        "unlabelled": counts * (not is_positive),
                    }
                )


def _entries(
    sample: DataFrame, stems: list[str], scales: np.ndarray | None = None
) -> DataFrame:
    """Return the sample's sparse feature matrix as ``example, stem, value``, where ``stem`` indexes ``stems``."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BLOCK_BYTES):
            row_indices, col_indices, values, _ = StemCounts(batch["text"]).features(
                pa.array(stems, pa.string())
            )
            values = values if scales is None else values * scales[col_indices]
            yield pa.record_batch(
                {
                    "example": batch["example"].take(row_indices),
                    "stem": col_indices,
                    "value": values,
                }
            )

    return sample.mapInArrow(
        extract_features, "example bigint, stem bigint, value double"
    )
