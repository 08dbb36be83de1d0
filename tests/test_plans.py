"""Check that query plans avoid operations that would fail or scale poorly on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, least, lit, nullif, spark_partition_id

from basketry.plans.key_filter import KeyBloomFilter
from basketry.plans.lineage import materialize_table, get_checkpoint_dir
from basketry.plans.ordering import top_k_per_group, with_position
from basketry.queries import baskets, recommendations
from basketry.queries.warehouse import Warehouse
from tests.plain import collect_sorted_rows


@pytest.mark.usefixtures("either_plan")
def test_matching_uses_jvm_equi_join_with_partial_aggregation(
    spark, small_warehouse, plan_of
):
    plan = plan_of(recommendations.recommend_with_reason(spark, small_warehouse))
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SortAggregate|SinglePartition", plan
    )
    assert "partial_min(priority" in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_rules_above_the_limit_are_not_broadcast(spark, small_warehouse, plan_of):
    assert "Broadcast" not in plan_of(
        recommendations.recommend_with_reason(spark, small_warehouse)
    )


def test_lines_are_parsed_once_and_other_filters_are_pushed_down(
    spark, small_warehouse, plan_of
):
    plan = plan_of(
        Warehouse(spark, small_warehouse)
        .baskets()
        .filter("store_id = 117")
        .select("items")
    )
    assert plan.count("regexp_extract") == 1
    assert "EqualTo(store_id,117)" in plan
    assert "ReadSchema: struct<store_id:bigint,line:string>" in plan


def test_item_counts_and_support_threshold_reuse_exchange(
    spark, small_warehouse, plan_of
):
    frequent_df = baskets.frequent_items(spark, small_warehouse)
    frequent_df.collect()
    assert "ReusedExchange" in plan_of(frequent_df)


def test_with_position_avoids_single_partition(spark, configure, plan_of):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = with_position(
        spark.range(3_000).select(least("id", lit(2_000)).alias("n")), [desc("n")]
    )
    assert collect_sorted_rows(numbered_df, "position", "n") == [
        (position, min(2_999 - position, 2_000)) for position in range(3_000)
    ]
    assert "Window" not in plan_of(numbered_df)
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1


def test_top_k_per_group_applies_limit_before_shuffle(spark, plan_of):
    top_df = top_k_per_group(
        spark.range(5_000).withColumn("key", col("id") % 2), ["key"], ["id"], 100
    )
    assert re.search("WindowGroupLimit.*Partial", plan_of(top_df))


def test_materialize_table_uses_configured_checkpoint_dir(spark, configure, tmp_path):
    get_checkpoint_dir(spark)
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure("spark.checkpoint.dir", tmp_path)
    materialize_table(spark.range(3))
    assert list(Path(tmp_path).glob("*/*.parquet"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("key_type", ["int", "bigint"])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, key_type):
    df = spark.range(20_000).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 20 = 0").select(col("key").cast(key_type))
    expected = set(collect_sorted_rows(keys_df))
    actual = collect_sorted_rows(KeyBloomFilter(keys_df, "key").narrow(df, "key"))
    assert expected <= set(actual) and len(set(actual)) == len(actual) < 1.5 * len(
        expected
    )
