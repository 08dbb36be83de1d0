"""Reports on mined and stored association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from basketry.functions.formats import format_items
from basketry.functions.times import truncate_to_day, start_of_day
from basketry.operators import evaluation, itemsets, rules, significance
from basketry.operators.baskets import roll_up_baskets, to_baskets
from basketry.operators.mining import frequent_itemsets
from basketry.plans.lineage import materialize, new_scratch_path
from basketry.queries.itemsets import LATE_PERIOD_START
from basketry.queries.warehouse import Warehouse
from basketry.sources.stores import load_rules, save_rules


def rule_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every split of each stored itemset into an antecedent and a single consequent."""
    itemsets_df = itemsets.canonicalize_itemsets(
        Warehouse(spark, sf_dir).stored_itemsets()
    )
    return format_rule_output(itemsets.rule_candidates(itemsets_df), "freq")


def association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules from the baskets at the default support and confidence thresholds."""
    return format_rule_output(Warehouse(spark, sf_dir).mined_rules(), "confidence")


def association_rule_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute support, confidence, lift, leverage and conviction for rules mined at the default thresholds."""
    metrics_df = rules.rule_metrics(
        frequent_itemsets(Warehouse(spark, sf_dir).baskets())
    )
    return format_rule_output(
        metrics_df, "freq", "support", "confidence", "lift", "leverage", "conviction"
    )


def significant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test whether every antecedent item of a mined rule significantly increases its consequent's probability."""
    significance_df = significance.significant_rules(
        frequent_itemsets(Warehouse(spark, sf_dir).baskets())
    )
    return format_rule_output(significance_df, "z", "significant")


def validate_rules(spark: SparkSession, sf_dir: str, strict: bool = False) -> DataFrame:
    """Return the stored rules that fail validation and must not be served, with the failure reason."""
    return rules.validate_rules(
        Warehouse(spark, sf_dir).table("stored_rules"), strict
    ).select("rule_id", "reason")


def rank_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the valid stored rules by recommendation priority."""
    ranked_df = rules.rank_rules(Warehouse(spark, sf_dir).rules()).withColumn(
        "antecedent", format_items("antecedent")
    )
    return ranked_df.select("rule_id", "position", *rules.RULE_COLUMNS)


def prune_redundant_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive rules from the stored itemsets, then save and return those that can affect a recommendation."""
    rules_df = rules.association_rules(
        itemsets.canonicalize_itemsets(Warehouse(spark, sf_dir).stored_itemsets())
    )
    model_path = new_scratch_path(spark, "rules")
    save_rules(rules.prune_redundant_rules(rules_df), model_path)
    return format_rule_output(load_rules(spark, model_path), "confidence")


def rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules on the earlier period and measure their confidence on the later period."""
    baskets_df = Warehouse(spark, sf_dir).baskets()
    is_late = col("sold_at") >= start_of_day(LATE_PERIOD_START)
    rules_df = rules.association_rules(frequent_itemsets(baskets_df.filter(~is_late)))
    evaluated_df = rules.RuleEvaluator(rules_df).evidence(baskets_df.filter(is_late))
    report_df = format_rule_output(evaluated_df, "confidence", "held", "confirmed")
    report_df = report_df.withColumn("test_confidence", try_divide("confirmed", "held"))
    return report_df.withColumnsRenamed(
        {"held": "test_held", "confirmed": "test_confirmed"}
    )


def threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count itemsets, rules and users served across a grid of support and confidence thresholds."""
    warehouse = Warehouse(spark, sf_dir)
    sweep_df = evaluation.threshold_sweep(
        warehouse.baskets(), warehouse.users(), (0.05, 0.092, 0.2, 0.3), (0.6, 0.8, 0.9)
    )
    return sweep_df.select(
        F.round(col("min_support") * 1000).cast("int").alias("support_permille"),
        F.round(col("min_confidence") * 100).cast("int").alias("confidence_percent"),
        *("min_count", "itemsets", "rules", "users_served"),
    )


def category_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules between product categories to find patterns where individual items are too infrequent."""
    warehouse = Warehouse(spark, sf_dir)
    baskets_df = roll_up_baskets(
        warehouse.baskets(), warehouse.categories().toDF("item", "parent")
    )
    rules_df = rules.association_rules(
        frequent_itemsets(materialize(baskets_df.select("items")))
    )
    return format_rule_output(rules_df, "freq", "confidence", separator="|")


def event_type_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine rules between event types (string items), using one basket per user and day."""
    events_df = (
        Warehouse(spark, sf_dir)
        .table("events")
        .filter("user_id IS NOT NULL AND ts IS NOT NULL")
    )
    daily_baskets_df = to_baskets(
        events_df, ["user_id", truncate_to_day(col("ts"))], "event_type"
    )
    rules_df = rules.association_rules(
        frequent_itemsets(materialize(daily_baskets_df.select("items"))), 0.3
    )
    return format_rule_output(rules_df, "freq", "confidence", separator=",")


def format_rule_output(
    rules_df: DataFrame, *extra_cols: str, separator: str = " "
) -> DataFrame:
    """Select the antecedent as a delimited string, the consequent and ``extra_cols``."""
    return rules_df.select(
        format_items("antecedent", separator).alias("antecedent"),
        "consequent",
        *extra_cols,
    )
