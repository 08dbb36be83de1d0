"""Logistic regression on named feature columns, with evaluation metrics.

Models are saved as human-readable ``feature, weight`` tables and applied as plain column expressions.
"""

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, exp, floor, lit

from basketry.plans.lineage import materialize
from basketry.plans.sizing import create_local_df
from basketry.sources.tables import write_table

_MODEL_SCHEMA = "feature string, weight double"
_INTERCEPT = "(intercept)"
# Round weights so predictions are reproducible: lower-order digits depend on task completion order.
_WEIGHT_DIGITS = 6
_NUM_SCORE_BINS = 1_000


def train(
    examples: DataFrame, features: Mapping[str, Column], label: Column, path: str
) -> None:
    """Fit a model to the labelled examples and save it. Null features are treated as 0.

    One all-zero example per class acts as a weak prior, so training succeeds even on single-class data.
    """
    spark = examples.sparkSession
    prior_rows = [([0.0] * len(features), class_label) for class_label in (0.0, 1.0)]
    prior_df = create_local_df(
        spark, prior_rows, "numbers array<double>, label double"
    ).coalesce(1)
    labelled_df = examples.filter(label.isNotNull()).select(
        array(*map(_to_double_or_zero, features.values())), label.cast("double")
    )
    training_df = materialize(prior_df.union(labelled_df)).withColumn(
        "features", array_to_vector(col("numbers"))
    )

    model = LogisticRegression(maxIter=30, regParam=0.002, tol=1e-5).fit(training_df)
    weights = zip([_INTERCEPT, *features], [model.intercept, *model.coefficients])
    rounded_weights = [
        (name, round(float(weight), _WEIGHT_DIGITS)) for name, weight in weights
    ]
    write_table(
        create_local_df(spark, rounded_weights, _MODEL_SCHEMA).coalesce(1), path
    )


def predict(df: DataFrame, features: Mapping[str, Column], path: str) -> DataFrame:
    """Score each row with the saved model, adding a ``probability`` column."""
    weights = dict(df.sparkSession.read.schema(_MODEL_SCHEMA).parquet(path).collect())
    margin = sum(
        (
            weights[name] * _to_double_or_zero(feature)
            for name, feature in features.items()
        ),
        lit(weights[_INTERCEPT]),
    )
    return df.withColumn("probability", 1 / (1 + exp(-margin)))


def compute_metrics(scored: DataFrame, label: Column) -> dict[str, float | None]:
    """Compute ROC AUC, mean predicted probability and observed positive rate from a probability histogram."""
    histogram = scored.filter(label.isNotNull()).groupBy(
        floor(col("probability") * _NUM_SCORE_BINS)
    )
    bins = sorted(
        histogram.agg(count_if(label), count_if(~label), F.sum("probability")).collect()
    )
    positives = negatives = concordant_pairs = probability_sum = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in bins:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    n_rows = positives + negatives
    return {
        "rows": n_rows,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_probability": probability_sum / n_rows if n_rows else None,
        "rate": positives / n_rows if n_rows else None,
    }


def _to_double_or_zero(feature: Column) -> Column:
    return coalesce(feature.cast("double"), lit(0.0))
