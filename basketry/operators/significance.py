"""Statistical significance tests for association rules."""

from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sort_array,
    sqrt,
    try_divide,
)

from basketry.functions.thresholds import DEFAULT_MIN_CONFIDENCE
from basketry.operators.rules import RULE_SIDES, association_rules
from basketry.plans.ordering import with_position
from basketry.plans.sizing import prepare_lookup


def significant_rules(
    itemsets: DataFrame,
    min_confidence: float = DEFAULT_MIN_CONFIDENCE,
    false_discovery_rate: float = 0.05,
) -> DataFrame:
    """Return `compute_rule_z_scores` with a ``significant`` flag, corrected for multiple testing."""
    return with_fdr_significance(
        compute_rule_z_scores(itemsets, min_confidence), false_discovery_rate
    )


def compute_rule_z_scores(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Return ``antecedent, consequent, z`` for the rules derived from mined itemsets.

    Each antecedent item is tested against the consequent within the baskets containing the other antecedent items.
    ``z`` is the minimum of these z-scores, so a rule is scored by its least informative item. All required counts
    come from subsets of a frequent itemset, so the baskets are not rescanned.
    """
    tests = association_rules(itemsets, min_confidence).withColumn(
        "tested", explode("antecedent")
    )
    other_items = array_remove("antecedent", col("tested"))
    subsets = {
        "others_freq": other_items,
        "consequent_freq": sort_array(array_append(other_items, col("consequent"))),
    }
    counts = prepare_lookup(itemsets.select("items", "freq"))
    for name, subset in subsets.items():
        tests = tests.withColumn("items", subset).join(
            counts.toDF("items", name), "items", "left"
        )

    # Use decimals: products of counts can overflow 64 bits, and their difference must be exact.
    total = coalesce("others_freq", "baskets").cast("decimal(18,0)")
    joint, item, consequent = (
        col(c).cast("decimal(18,0)")
        for c in ("freq", "antecedent_freq", "consequent_freq")
    )
    deviation = (joint * total - item * consequent).cast("double")
    marginal_product = (item * (total - item)).cast("double") * (
        consequent * (total - consequent)
    ).cast("double")
    z_score = coalesce(
        try_divide(deviation * sqrt(total), sqrt(marginal_product)), lit(0.0)
    )
    return tests.groupBy(RULE_SIDES).agg(F.min(z_score).alias("z"))


def with_fdr_significance(scores: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Add a ``significant`` flag to the one-sided z-scores in ``z``, using the Benjamini-Hochberg (1995) procedure.

    The k-th highest of M scores passes if its p-value is at most ``false_discovery_rate * k / M``. All scores at or
    above the lowest passing score are significant.
    """
    if not 0 < false_discovery_rate < 1:
        raise ValueError(
            f"false_discovery_rate must lie in (0, 1), got {false_discovery_rate}"
        )

    @arrow_udf("double")
    def compute_critical_z(probabilities: pa.Array) -> pa.Array:
        return pa.array(
            [
                -quantile
                for quantile in map(NormalDist().inv_cdf, probabilities.to_pylist())
            ],
            pa.float64(),
        )

    ranked = with_position(scores, [desc("z"), *scores.drop("z").columns])
    p_threshold = false_discovery_rate * (col("position") + 1) / max(1, ranked.count())
    z_cutoff = (
        ranked.filter(col("z") >= compute_critical_z(p_threshold))
        .agg(F.min("z"))
        .scalar()
    )
    return ranked.select(
        *scores.columns, coalesce(col("z") >= z_cutoff, lit(False)).alias("significant")
    )
