"""Queries that save, export, audit and compare stored results."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, when

from basketry.functions.formats import ITEMSET_STYLES, format_items
from basketry.functions.times import start_of_day
from basketry.jobs import chain
from basketry.jobs.comparison import diff_exports
from basketry.jobs.incremental import IncrementalItemsets
from basketry.jobs.upkeep import (
    UserHoldingsTable,
    RecommendationTable,
    ServingRuleTable,
)
from basketry.operators.compare import compare_runs, number_run_lines
from basketry.operators.itemsets import (
    audit_itemsets,
    canonicalize_itemsets,
    filter_valid_itemsets,
)
from basketry.operators.recommend import recommend
from basketry.plans.lineage import run_with_metrics, new_scratch_path
from basketry.queries.rules import format_rule_output
from basketry.queries.warehouse import Warehouse
from basketry.sources import text
from basketry.sources.stores import load_itemsets, load_rules, save_itemsets, save_rules
from basketry.sources.tables import table_path

log = logging.getLogger(__name__)

# Baskets received on or after this date belong to the latest delivery.
LATEST_DELIVERY_START = date(2025, 3, 24)


def itemset_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new itemset store with one canonical row per itemset and return its contents."""
    store_path = new_scratch_path(spark, "itemsets")
    log.info(
        "Saved %d itemsets",
        save_itemsets(
            canonicalize_itemsets(Warehouse(spark, sf_dir).stored_itemsets()),
            store_path,
        ),
    )
    return load_itemsets(spark, store_path).withColumn("items", format_items("items"))


def rule_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a new rule store with only the rules valid for serving and return its contents."""
    store_path = new_scratch_path(spark, "rules")
    log.info("Saved %d rules", save_rules(Warehouse(spark, sf_dir).rules(), store_path))
    return load_rules(spark, store_path).withColumn(
        "antecedent", format_items("antecedent")
    )


def rules_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Derive a rule store from the saved itemsets, without mining again, and return its contents."""
    work_dir = new_scratch_path(spark, "rules-job")
    chain.rules_job(spark, table_path(sf_dir, "stored_itemsets"), work_dir)
    return format_rule_output(
        load_rules(spark, f"{work_dir}/{chain.RULE_STORE}"), "confidence"
    )


def audit_itemset_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check that the itemset store is complete and consistent before rules are derived from it."""
    itemsets, metrics = run_with_metrics(
        canonicalize_itemsets(Warehouse(spark, sf_dir).stored_itemsets()),
        sets=count("*"),
        candidates=F.sum(when(size("items") > 1, size("items")).otherwise(0)),
    )
    log.info(
        "Checked %d sets and %d rule candidates",
        metrics["sets"],
        metrics["candidates"] or 0,
    )
    return format_rule_output(
        audit_itemsets(itemsets), "freq", "antecedent_freq", "problem"
    )


def export_itemsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the itemset store in every text style and return the lines, with positions for sorted styles."""
    itemsets = filter_valid_itemsets(Warehouse(spark, sf_dir).stored_itemsets())
    export_dir = new_scratch_path(spark, "exports")
    exports = []
    for style, (*_, is_sorted) in ITEMSET_STYLES.items():
        path = f"{export_dir}/{style}"
        log.info(
            "Wrote %d lines to %s", text.export_itemsets(itemsets, path, style), path
        )
        unnumbered_lines = text.read_lines(spark, path).withColumn(
            "position", lit(None).cast("bigint")
        )
        lines = text.read_numbered_lines(spark, path) if is_sorted else unnumbered_lines
        exports.append(lines.select(lit(style).alias("style"), "position", "line"))
    return reduce(DataFrame.union, exports)


def export_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the valid stored rules as human-readable text and return the lines."""
    path = new_scratch_path(spark, "rule-lines")
    log.info(
        "Wrote %d rules to %s",
        text.export_rules(Warehouse(spark, sf_dir).rules(), path),
        path,
    )
    return text.read_lines(spark, path).select("line")


def export_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each user's top recommendation from the stored rules, ordered by user key, and return the lines."""
    warehouse = Warehouse(spark, sf_dir)
    path = new_scratch_path(spark, "recommendation-lines")
    text.export_recommendations(recommend(warehouse.users(), warehouse.rules()), path)
    return text.read_numbered_lines(spark, path)


def compare_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each run's output with the baseline, both line by line and ignoring order."""
    return compare_runs(
        number_run_lines(Warehouse(spark, sf_dir).table("result_lines"))
    )


def diff_itemset_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the itemsets that differ between each run and the baseline, ignoring line and item order."""
    differences = diff_exports(
        Warehouse(spark, sf_dir).table("result_lines"),
        new_scratch_path(spark, "unreadable-lines"),
    )
    return differences.withColumn("items", format_items("items"))


def incremental_mining(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the itemsets of the earlier baskets, apply the latest delivery and return the changes."""
    baskets = Warehouse(spark, sf_dir).baskets()
    is_new = col("received_at") >= start_of_day(LATEST_DELIVERY_START)
    store = IncrementalItemsets(spark, new_scratch_path(spark, "incremental-itemsets"))
    store.apply(baskets.filter(~is_new), delivery=0)
    store.apply(baskets.filter(is_new), delivery=1)
    return store.changes(delivery=1).withColumn("items", format_items("items"))


def merge_rule_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newly mined rules into the serving table and return each rule with its change type."""
    warehouse = Warehouse(spark, sf_dir)
    work_dir = new_scratch_path(spark, "served-rules")
    serving_table = ServingRuleTable(spark, f"{work_dir}/rules")
    serving_table.initialize(warehouse.table("stored_rules"), f"{work_dir}/quarantine")
    return serving_table.merge(warehouse.mined_rules()).withColumn(
        "antecedent", format_items("antecedent")
    )


def upsert_user_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge each week's purchases and returns, then return each user's holdings with their latest event IDs."""
    warehouse = Warehouse(spark, sf_dir)
    holdings = UserHoldingsTable(spark, new_scratch_path(spark, "holdings"))
    holdings.initialize(warehouse.users())
    holdings.apply_weeks(warehouse.table("purchase_log"))
    return holdings.table.read().select(
        "user_key", "item", col("event_id").alias("last_event_id")
    )


def refresh_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save one recommendation per user, refresh it for users with purchases and return the changes."""
    warehouse = Warehouse(spark, sf_dir)
    recommendations = RecommendationTable(
        spark, new_scratch_path(spark, "recommendations"), warehouse.rules()
    )
    recommendations.initialize(warehouse.users())
    return recommendations.refresh(warehouse.users(), warehouse.table("purchase_log"))
