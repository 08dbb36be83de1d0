"""Basket topic modelling with latent Dirichlet allocation (LDA). Each topic is a distribution over items."""

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    array_size,
    col,
    count,
    lit,
    posexplode,
    when,
)

from basketry.functions.sets import item_type
from basketry.functions.thresholds import validate_positive, min_support_count
from basketry.plans.lineage import materialize, run_with_metrics
from basketry.plans.sizing import create_local_df, repartition_if_small

_STEPS_PER_PASS = 10
_TOP_ITEMS_PER_TOPIC = 10


def fit_basket_topics(
    baskets: DataFrame,
    k: int,
    min_support: float,
    min_count: int = 1,
    max_support: float = 1.0,
    key: str = "basket_id",
    passes: int = 2,
) -> tuple[DataFrame, DataFrame]:
    """Fit ``k`` topics on the frequent items, excluding those above ``max_support``.

    Returns every basket's ``share`` of each ``topic``, summing to 1, and the topics with their top ``items`` and
    those items' ``weights``. Each of the ``passes`` runs ten online LDA iterations on random 10% mini-batches.
    """
    validate_positive("passes", passes)
    spark = baskets.sparkSession
    items_ddl = f"array<{item_type(baskets).simpleString()}>"
    documents = baskets.select(key, col("items").cast("array<string>").alias("words"))
    documents, metrics = run_with_metrics(
        documents, baskets=count("*"), entries=F.sum(array_size("words"))
    )
    n_baskets = metrics["baskets"]
    min_doc_freq = min_support_count(n_baskets, min_support, min_count)
    max_doc_freq = min_support_count(n_baskets, max_support, min_doc_freq)
    # Upper bound on the number of frequent items, so the vocabulary is never truncated.
    max_vocab_size = min((metrics["entries"] or 0) // min_doc_freq + 1, 2**31 - 1)
    vectorizer = CountVectorizer(
        inputCol="words",
        outputCol="features",
        minDF=min_doc_freq,
        maxDF=max_doc_freq,
        vocabSize=max_vocab_size,
    )
    vectorizer = vectorizer.fit(documents)
    vocabulary = vectorizer.vocabulary

    if vocabulary:
        features_df = materialize(
            vectorizer.transform(repartition_if_small(documents, n_baskets, key)).drop(
                "words"
            )
        )
        lda = LDA(
            k=k,
            maxIter=passes * _STEPS_PER_PASS,
            subsamplingRate=1 / _STEPS_PER_PASS,
            learningOffset=2.0,
        )
        model = lda.setSeed(0).fit(features_df)
        distributions = model.transform(features_df).select(
            key, vector_to_array(col("topicDistribution")).alias("shares")
        )
        topic_descriptions = model.describeTopics(_TOP_ITEMS_PER_TOPIC).collect()
        topics = [
            (topic, [vocabulary[index] for index in indices], weights)
            for topic, indices, weights in topic_descriptions
        ]
    else:
        distributions = documents.select(
            key, array_repeat(lit(1 / k), k).alias("shares")
        )
        topics = [(topic, [], []) for topic in range(k)]

    shares = distributions.select(
        key,
        posexplode("shares").alias("topic", "share"),
        array_max("shares").alias("most"),
    )
    # Baskets without frequent items carry no topic information, so fall back to a uniform distribution.
    shares = shares.withColumn(
        "share", when(col("most") > 0, col("share")).otherwise(1 / k)
    ).drop("most")
    topic_descriptions = create_local_df(
        spark, topics, "topic int, items array<string>, weights array<double>"
    )
    return shares, topic_descriptions.withColumn("items", col("items").cast(items_ddl))
