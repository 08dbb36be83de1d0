"""Generate, score, validate, rank and prune single-consequent association rules."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    try_divide,
    when,
)

from basketry.functions.sets import to_sorted_set, has_null, is_null_or_empty
from basketry.functions.thresholds import DEFAULT_MIN_CONFIDENCE, validate_fraction
from basketry.operators.containment import PatternIndex
from basketry.operators.itemsets import get_singleton_counts, with_antecedent_freq
from basketry.operators.parsing import raise_on_invalid_rows
from basketry.plans.lineage import materialize, materialize_compact
from basketry.plans.ordering import top_k_per_group, with_position

RULE_SIDES = ["antecedent", "consequent"]
RULE_COLUMNS = [*RULE_SIDES, "confidence"]


def association_rules(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Return rules whose unrounded ``confidence`` (``freq / antecedent_freq``) is at least ``min_confidence``."""
    validate_fraction("min_confidence", min_confidence)
    rules = with_antecedent_freq(itemsets).withColumn(
        "confidence", col("freq") / col("antecedent_freq")
    )
    return rules.filter(col("confidence") >= float(min_confidence))


def rule_metrics(
    itemsets: DataFrame, min_confidence: float = DEFAULT_MIN_CONFIDENCE
) -> DataFrame:
    """Return `association_rules` for mined itemsets, with ``support``, ``lift``, ``leverage`` and ``conviction``.

    Conviction is null when confidence is 1. Counts are multiplied as decimals because their product can overflow
    64 bits.
    """
    consequent_counts = get_singleton_counts(itemsets).toDF(
        "consequent", "consequent_freq"
    )
    joint, antecedent, consequent, total = (
        col(name).cast("decimal(18,0)")
        for name in ("freq", "antecedent_freq", "consequent_freq", "baskets")
    )

    def safe_divide(dividend: Column, divisor: Column) -> Column:
        return try_divide(dividend.cast("double"), divisor.cast("double"))

    metrics = {
        "support": safe_divide(joint, total),
        "lift": safe_divide(joint * total, antecedent * consequent),
        "leverage": safe_divide(joint * total - antecedent * consequent, total * total),
        "conviction": safe_divide(
            antecedent * (total - consequent), total * (antecedent - joint)
        ),
    }
    return (
        association_rules(itemsets, min_confidence)
        .join(consequent_counts, "consequent")
        .withColumns(metrics)
    )


def validate_rules(rules: DataFrame, strict: bool = False) -> DataFrame:
    """Return the invalid rules, or raise on the first one if ``strict`` is set.

    ``reason`` is the first failed check: ``no_antecedent``, ``null_item``, ``overlap`` or ``bad_confidence``.
    """
    invalid_rules = rules.withColumn("reason", _invalid_reason()).filter(
        col("reason").isNotNull()
    )
    if strict:
        raise_on_invalid_rows(invalid_rules, "rule")
    return invalid_rules


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the valid rules, with each antecedent normalized to a sorted set."""
    return rules.filter(_invalid_reason().isNull()).withColumn(
        "antecedent", to_sorted_set("antecedent")
    )


def recommendation_order(item_col: str = "item") -> list[Column]:
    """Return the recommendation sort order: confidence descending, then item as a string (so 10 before 9)."""
    return [desc("confidence"), col(item_col).cast("string")]


def rule_priority(rules: DataFrame) -> list[Column]:
    """Return `recommendation_order` with ties broken by antecedent and, if present, ``rule_id``."""
    return [
        *recommendation_order("consequent"),
        *(col(name) for name in ("antecedent", "rule_id") if name in rules.columns),
    ]


def deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Keep the top rule by `rule_priority` per antecedent and consequent, to avoid matching duplicates."""
    return top_k_per_group(rules, RULE_SIDES, rule_priority(rules), 1, "_place").drop(
        "_place"
    )


def rank_rules(rules: DataFrame) -> DataFrame:
    """Add each rule's ``position`` by `rule_priority`."""
    return with_position(rules, rule_priority(rules))


def prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules dominated by one with the same consequent, a subset antecedent and equal or higher confidence.

    The dominating rule matches whenever the dropped one does, so recommendations are unchanged. Rules must be unique
    by antecedent and consequent. An equi-join first removes rules dominated by one that is a single item shorter,
    which covers most cases. Dominance is transitive, so the containment join needs only the remaining rules.
    """
    rules = materialize(rules.select(RULE_COLUMNS))
    other_rules = rules.toDF("rival", "rival_consequent", "rival_confidence")
    dominates = (col("rival_consequent") == col("consequent")) & (
        col("rival_confidence") >= col("confidence")
    )

    def exclude(candidates: DataFrame, dominated: DataFrame) -> DataFrame:
        return candidates.join(dominated.select(RULE_SIDES), RULE_SIDES, "left_anti")

    is_one_shorter = col("rival") == array_remove("antecedent", col("left_out"))
    exploded = rules.withColumn("left_out", explode("antecedent"))
    index = PatternIndex(
        exclude(rules, exploded.join(other_rules, is_one_shorter & dominates)).toDF(
            *other_rules.columns
        ),
        "rival",
    )

    remaining = index.patterns.toDF(*RULE_COLUMNS)
    probe_df = remaining.withColumns(
        {"sides": struct(RULE_SIDES), "items": col("antecedent")}
    )
    return exclude(
        remaining,
        index.join(probe_df, "sides", dominates & (size("rival") < size("antecedent"))),
    )


class RuleEvaluator:
    """Counts antecedent and full-rule matches in any number of basket tables. Duplicate rules are evaluated once."""

    def __init__(self, rules: DataFrame):
        # Surrogate key for (antecedent, consequent). Duplicates share a negative key, so only they are joined back.
        rules = materialize(
            rules.dropna(subset=RULE_SIDES).withColumn(
                "sides", monotonically_increasing_id()
            )
        )
        surrogate_key = when(count("*") == 1, F.min("sides")).otherwise(
            -1 - F.min("sides")
        )
        distinct_rules = rules.groupBy(RULE_SIDES).agg(surrogate_key.alias("sides"))
        self._index = PatternIndex(distinct_rules, "antecedent", tested="consequent")
        shared_keys = self._index.lookup(only=col("sides") < 0).withColumnRenamed(
            "sides", "_shared"
        )
        keyed_rules = rules.join(shared_keys, RULE_SIDES, "left").withColumn(
            "sides", coalesce("_shared", "sides")
        )
        self._rules = materialize_compact(keyed_rules.drop("_shared"))

    def evidence(
        self,
        baskets: DataFrame,
        key: str = "basket_id",
        by: Sequence[str] = (),
        stored: bool = False,
    ) -> DataFrame:
        """Return the rules with counts of baskets containing the antecedent (``held``) and both sides (``confirmed``).

        With ``by``, returns one row per rule and basket group in which it applies; otherwise, one row for every rule.
        Set ``stored`` if the baskets are read directly from a table and do not need to be materialized.
        """
        has_consequent = array_contains("items", col("consequent"))
        counts = (
            self._index.join(baskets.select(key, *by, "items"), key, stored=stored)
            .groupBy("sides", *by)
            .agg(count("*").alias("held"), count_if(has_consequent).alias("confirmed"))
        )
        evaluated_rules = self._rules.join(counts, "sides", "inner" if by else "left")
        return evaluated_rules.fillna(0, ["held", "confirmed"]).drop("sides")


def _invalid_reason() -> Column:
    return (
        when(is_null_or_empty("antecedent"), "no_antecedent")
        .when(has_null("antecedent") | col("consequent").isNull(), "null_item")
        .when(array_contains("antecedent", col("consequent")), "overlap")
        .when(~coalesce(col("confidence").between(0, 1), lit(False)), "bad_confidence")
    )
