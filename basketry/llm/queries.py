"""Predefined queries that run the corpus operators on a warehouse directory with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic), ``embeddings``
(vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha2,
    size,
    when,
)

from basketry.llm import web_archive
from basketry.llm.byte_bpe import BytePairCodec
from basketry.llm.embedding_dedup import find_embedding_duplicate_groups
from basketry.llm.language_model import fit_language_model, tokenize
from basketry.llm.packing import split_into_chunks, pack
from basketry.llm.pseudonyms import pseudonymize
from basketry.llm.simhash import find_simhash_groups
from basketry.llm.toxicity import ToxicityModel, fit_toxicity_model
from basketry.llm.vocabulary import get_tokenizer_path
from basketry.plans.lineage import new_scratch_path
from basketry.sources.tables import read_text_table, table_path

log = logging.getLogger(__name__)

SECRET_SETTING = "spark.basketry.pseudonyms.secret"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
_DEMONSTRATION_SECRET = "public and for demonstration only"


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of ``n_folds`` that is held out from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's trigram and unigram log10 probabilities under a model trained on nine of ten folds."""
    corpus = tokenize(
        read_text_table(spark, sf_dir, "documents"), learn_from=~is_held_out(10)
    )
    model = fit_language_model(corpus, order=3)
    return model.score(corpus).select(
        "doc_id",
        is_held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's match count (same label, cosine similarity >= 0.93) and duplicate group."""
    return find_embedding_duplicate_groups(
        _read_table(spark, sf_dir, "embeddings"), min_cosine=0.93
    )


def simhash_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its duplicate group (Hamming distance <= 2 per edge)."""
    groups = find_simhash_groups(
        read_text_table(spark, sf_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> ToxicityModel:
    """Train a toxicity model on four of five folds, using their labels for the positives and the class prior."""
    labels = _read_table(spark, sf_dir, "labels").filter(~is_held_out(5))
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("int"))).first()[0]
    return fit_toxicity_model(
        docs.filter(~is_held_out(5)), labels.filter(is_toxic), prior or 0.0
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and predicted label."""
    docs = read_text_table(spark, sf_dir, "documents")
    scores = train_toxicity_model(spark, docs, sf_dir).score(docs)
    return scores.select(
        "doc_id", is_held_out(5).alias("held_out"), "score", "predicted"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the pages to the shared scratch directory, then read the packages back and summarize each record."""
    packages = web_archive.write_packages(
        _read_table(spark, sf_dir, "pages"), new_scratch_path(spark, "web-archive")
    )
    records = web_archive.read_records(web_archive.locate_records(packages))
    page_id = when(col("error").isNull(), col("page_id").cast("bigint")).otherwise(
        raise_error(col("error"))
    )
    summaries = records.select(
        "record_id",
        "record_type",
        "refers_to",
        "payload_digest",
        page_id.alias("page_id"),
        page_id.alias("stored_as"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    resolved = web_archive.resolve_revisits(
        summaries, ["stored_as", "payload_bytes", "payload_digest"]
    )
    refers_to = when(col("record_type") == "revisit", col("stored_as")).alias(
        "refers_to"
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization secret, or a public fallback that lets anyone reverse the pseudonyms."""
    secret = spark.conf.get(SECRET_SETTING, None)
    if not secret:
        log.warning("%s is not set, so the pseudonyms protect nothing", SECRET_SETTING)
    return secret or _DEMONSTRATION_SECRET


def pseudonymized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document with its PII pseudonymized, along with the pseudonyms and their count."""
    docs = pseudonymize(
        read_text_table(spark, sf_dir, "documents"), get_pseudonym_secret(spark)
    )
    return docs.withColumn("n_replaced", size("pseudonyms").cast("bigint"))


def load_byte_pair_codec() -> BytePairCodec:
    """Load the byte-level BPE codec with a 50,256-token vocabulary."""
    return BytePairCodec.from_file(get_tokenizer_path("byte_bpe_50k.tiktoken"))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = load_byte_pair_codec()
    decoded = codec.decode(codec.encode(read_text_table(spark, sf_dir, "documents")))
    digests = (sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded"))
    return decoded.select("doc_id", "n_tokens", *digests)


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return each document chunk's position in packed 4,096-token sequences, with a checksum in place of its tokens."""
    chunks = split_into_chunks(
        docs, get_tokenizer_path("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `build_packing_layout` on all documents."""
    return build_packing_layout(read_text_table(spark, sf_dir, "documents"))


def _read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
