"""Pipeline that turns raw documents into a packing layout for training sequences.

The stages filter toxic documents, remove near duplicates, pseudonymize PII and pack the remaining documents into
sequences. Every stage except the last returns the same columns as ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from basketry.llm.pseudonyms import pseudonymize_text
from basketry.llm.queries import (
    build_packing_layout,
    get_pseudonym_secret,
    train_toxicity_model,
)
from basketry.llm.simhash import drop_near_duplicates
from basketry.plans.lineage import materialize_table
from basketry.sources.tables import table_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and ``labels``, then drop toxic documents. Null and empty texts are kept."""
    return train_toxicity_model(spark, docs, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id of each SimHash group. Texts without words are one group, and rows without an id stay."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in ``text`` without dropping rows. Recompute ``n_chars`` unless the new text is null."""
    pseudonymized = docs.withColumn(
        "text", pseudonymize_text(col("text"), get_pseudonym_secret(spark))["text"]
    )
    return pseudonymized.withColumn(
        "n_chars", coalesce(length("text").cast("bigint"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its position in a sequence. Null or empty text becomes one EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
