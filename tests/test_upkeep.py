"""Tests for table updates: replays are idempotent, and interrupted writes never expose partial state."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from basketry.jobs.incremental import IncrementalItemsets
from basketry.jobs.upkeep import (
    UserHoldingsTable,
    RecommendationTable,
    ServingRuleTable,
)
from basketry.operators.mining import SearchSpace
from basketry.plans.sizing import create_local_df
from basketry.sources.tables import SCHEMAS
from basketry.sources.versioned import KeyedTable, VersionedTable
from tests.plain import (
    RULE_SCHEMA,
    make_items_df,
    frequent_sets,
    random_baskets,
    collect_sorted_rows,
)


def make_scans_df(spark, *events):
    """Build a purchase log DataFrame from ``(event_id, user_key, item, quantity, day of April)`` tuples."""
    rows = [
        (event_id, 0, user, item, quantity, *[datetime(2025, 4, day)] * 2)
        for event_id, user, item, quantity, day in events
    ]
    return create_local_df(spark, rows, SCHEMAS["purchase_log"])


def test_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["day"])
    schema = "day date, n int"
    table.commit(create_local_df(spark, [], schema), 0)
    assert collect_sorted_rows(table.read()) == []

    df = create_local_df(spark, [(date(2025, 1, n), n) for n in (1, 2)], schema)
    with pytest.raises(PySparkException):
        table.commit(
            df.repartition(2).withColumn(
                "n", when(col("n") > 1, raise_error("stop")).otherwise(1)
            ),
            1,
        )
    assert table.next_version() == 1
    table.commit(df, 1)
    table.commit(df, 1)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert collect_sorted_rows(table.read(before=1)) == []


def test_upserts_replacements_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    schema = "key int, value string"
    table.upsert(create_local_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema), 0)
    table.upsert(
        create_local_df(spark, [(2, "B"), (4, "D")], schema),
        5,
        replacing=table.read().filter("key > 1"),
    )
    table.compact()
    table.upsert(create_local_df(spark, [(4, "replayed")], schema), 5)
    table.upsert(create_local_df(spark, [(1, "A")], schema), 6)
    assert collect_sorted_rows(table.read()) == [(1, "A"), (2, "B"), (4, "D")]
    assert collect_sorted_rows(table.read(before=5)) == [(1, "a"), (2, "b"), (3, "c")]
    with pytest.raises(ValueError, match="past version 3"):
        table.upsert(create_local_df(spark, [], schema), 3)


def test_auto_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("basketry.sources.versioned._COMMITS_WORTH_COMPACTING", 3)
    table = VersionedTable(spark, str(tmp_path))
    for version in range(7):
        table.commit(spark.range(version, version + 1), version)
    assert collect_sorted_rows(table.read()) == [(n,) for n in range(7)]
    assert collect_sorted_rows(table.added_in(4)) == [(4,)]
    input_dirs = {Path(file).parent.name for file in table.read().inputFiles()}
    assert input_dirs == {
        "commit=0000000002-folded",
        "commit=0000000005-folded",
        "commit=0000000006",
    }


def test_compaction_rewrites_each_row_once_and_skips_earlier_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketry.sources.versioned._COMMITS_WORTH_COMPACTING", 3)
    table = VersionedTable(spark, str(tmp_path), partition_by=["day"])
    for version in sorted([*range(13)] * 2):
        table.commit(
            spark.range(100 * version, 100 * version + 100).withColumn(
                "day", lit(version // 3)
            ),
            version,
        )
    assert collect_sorted_rows(table.read(), "id") == [(n,) for n in range(1300)]
    assert table.read(before=8).count() == 800

    compacted_dirs = sorted(tmp_path.glob("*-folded"))
    assert [
        [partition.name for partition in commit_dir.glob("day=*")]
        for commit_dir in compacted_dirs
    ] == [[f"day={n}"] for n in range(4)]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for commit_dir in compacted_dirs
            for file in commit_dir.rglob("*.parquet")
        )
        == 1200
    )
    assert [Path(path).name for path in table.superseded()] == [
        f"commit={version:010d}" for version in range(12)
    ]


def test_keyed_table_is_fully_rewritten_only_after_doubling_in_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("basketry.sources.versioned._COMMITS_WORTH_COMPACTING", 2)
    table, latest_by_id = KeyedTable(spark, str(tmp_path), ["id"]), {}
    for version, size in enumerate([20_000, 10, 5, 20, 15_000, 15_000, 1]):
        table.upsert(
            spark.range(0, size, 1, 1).selectExpr(
                "id", f"{version} AS value", "id = 7 AS deleted"
            ),
            version,
        )
        latest_by_id |= dict.fromkeys(range(size), version)
    assert [
        path.name.rpartition("-")[2] for path in sorted(tmp_path.glob("commit=*-*"))
    ] == ["folded"] * 2 + ["whole"]
    assert collect_sorted_rows(table.read()) == [
        row for row in latest_by_id.items() if row[0] != 7
    ]


def test_batch_is_counted_incrementally_and_only_deltas_are_written(
    spark, tmp_path, monkeypatch
):
    first_batch = [[1, 2, 3]] * 30 + [[4, 5]] * 19 + [[6]] * 20 + [[7]] * 31
    batches = [first_batch, [[4, 5]] * 3 + [[1]], [[3, 6, 7]] * 40]
    store = IncrementalItemsets(spark, str(tmp_path), 0.2)
    basket_counts = []
    original_extend = SearchSpace.extend

    def spy_extend(space, blocks_df, *args):
        basket_counts.append(blocks_df.agg(F.sum("n_baskets")).first()[0])
        return original_extend(space, blocks_df, *args)

    store.apply(make_items_df(spark, first_batch).coalesce(1), 0)
    monkeypatch.setattr(SearchSpace, "extend", spy_extend)
    store.apply(make_items_df(spark, batches[1]), 1)
    assert basket_counts == [4]
    inserted = [(items, 22, False) for items in [(4,), (4, 5), (5,)]]
    assert collect_sorted_rows(store.store.added_in(1)) == [
        ((1,), 31, False),
        *inserted,
        ((6,), None, True),
    ]

    store.apply(make_items_df(spark, batches[2]), 2)
    assert basket_counts == [4, 40, 144, 144]
    assert collect_sorted_rows(store.itemsets()) == sorted(
        (*row, 144) for row in frequent_sets(sum(batches, []), 0.2).items()
    )


def test_incremental_mining_matches_full_recompute(spark, tmp_path, monkeypatch):
    first_batch = random_baskets(15, 150, 9, 6)
    second_batch = random_baskets(16, 5, 9, 9)
    new_item_batch = [[0, 77]] * 40
    store = IncrementalItemsets(spark, str(tmp_path), 0.1)

    def assert_itemsets_match(baskets):
        assert dict(
            collect_sorted_rows(store.itemsets(), "items", "freq")
        ) == frequent_sets(baskets, 0.1)

    def raise_interrupted(*_):
        raise InterruptedError

    store.apply(make_items_df(spark, first_batch), 0)
    store.apply(make_items_df(spark, second_batch), 1)
    store.apply(make_items_df(spark, second_batch), 1)
    assert_itemsets_match(first_batch + second_batch)
    assert VersionedTable(spark, f"{tmp_path}/watched_items").last_version() == 0

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", raise_interrupted)
        store.apply(make_items_df(spark, new_item_batch), 2)
    assert_itemsets_match(first_batch + second_batch)
    with pytest.raises(ValueError, match="Delivery 2"):
        store.apply(make_items_df(spark, []), 3)

    store.apply(make_items_df(spark, new_item_batch), 2)
    assert_itemsets_match(first_batch + second_batch + new_item_batch)
    changes = dict(collect_sorted_rows(store.changes(2), "items", "change"))
    assert (changes[0, 77], changes[(0,)], changes[(1,)]) == (
        "insert",
        "update",
        "keep",
    )
    assert "delete" in changes.values()


def test_rule_merge_is_idempotent(spark, tmp_path):
    serving_rules = ServingRuleTable(spark, f"{tmp_path}/rules")
    stored_rules = [
        ([2, 1], 3, 0.5),
        ([1, 2, 2], 3, 0.95),
        ([1], 2, 0.8),
        ([1], 1, 0.9),
    ]
    serving_rules.initialize(
        create_local_df(spark, stored_rules, RULE_SCHEMA), f"{tmp_path}/quarantine"
    )
    new_rules_df = create_local_df(
        spark, [([1, 2], 3, 0.85), ([5], 6, 1.0)], RULE_SCHEMA
    )
    expected = [
        ((1,), 2, 0.8, 0.8, "keep"),
        ((1, 2), 3, 0.85, 0.95, "update"),
        ((5,), 6, 1.0, None, "insert"),
    ]
    assert collect_sorted_rows(serving_rules.merge(new_rules_df)) == expected
    serving_rules.merge(new_rules_df)
    assert collect_sorted_rows(serving_rules.table.read()) == [
        rule[:3] for rule in expected
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "reason"
    ) == [("overlap",)]


def test_late_arriving_scan_does_not_overwrite_newer_scan(spark, tmp_path):
    holdings = UserHoldingsTable(spark, str(tmp_path))
    holdings.initialize(make_items_df(spark, [[1, 2, 3]], "user_key"))
    newer_scans_df = make_scans_df(
        spark, (10, 0, 1, -1, 9), (11, 0, 2, 1, 9), (12, 7, 5, 2, 9), (13, 0, 3, 0, 9)
    )
    holdings.apply(newer_scans_df, 1)
    holdings.table.compact()
    holdings.apply(make_scans_df(spark, (20, 0, 1, 1, 8), (9, 0, 2, -1, 9)), 2)
    holdings.apply(newer_scans_df, 1)
    assert collect_sorted_rows(
        holdings.table.read(), "user_key", "item", "event_id"
    ) == [(0, 2, 11), (0, 3, None), (7, 5, 12)]


def test_refresh_writes_only_changed_users_and_is_idempotent(spark, tmp_path):
    rules_df = create_local_df(spark, [([1], 2, 0.9), ([3], 4, 0.9)], RULE_SCHEMA)
    users_df = make_items_df(spark, [[1], [1], [], [1]], "user_key")
    recommendations = RecommendationTable(spark, str(tmp_path), rules_df)
    recommendations.initialize(users_df)
    scans_df = make_scans_df(
        spark,
        (1, 0, 2, 1, 1),
        (2, 1, 9, 1, 1),
        (3, 2, 3, 1, 1),
        (4, 3, 2, -1, 1),
        (5, 99, 1, 1, 1),
    )
    assert collect_sorted_rows(recommendations.refresh(users_df, scans_df)) == [
        (0, 2, None),
        (2, None, 4),
    ]
    assert recommendations.refresh(users_df, scans_df).isEmpty()
    assert recommendations.table.last_version() == 1
    assert collect_sorted_rows(recommendations.table.read()) == [
        (0, None),
        (1, 2),
        (2, 4),
        (3, 2),
    ]


def test_apply_weeks_resumes_after_partial_week(spark, tmp_path):
    holdings = UserHoldingsTable(spark, str(tmp_path))
    events = [(1, 0, 4, 1, 1), (2, 0, 5, 1, 8), (3, 0, 1, -1, 11), (4, 0, 6, 1, 15)]
    holdings.initialize(make_items_df(spark, [[1, 2]], "user_key"))
    for end in (2, 4, 4):
        holdings.apply_weeks(make_scans_df(spark, *events[:end]))
    assert collect_sorted_rows(holdings.table.read(), "item", "event_id") == [
        (2, None),
        (4, 1),
        (5, 2),
        (6, 4),
    ]
    assert holdings.table.last_version() == 4


def test_refresh_persists_purchases_across_runs(spark, tmp_path):
    rules_df = create_local_df(spark, [([1], 2, 0.9), ([1], 3, 0.8)], RULE_SCHEMA)
    users_df = make_items_df(spark, [[1]], "user_key")
    RecommendationTable(spark, str(tmp_path), rules_df).initialize(users_df)
    for item, expected_change in [(2, (0, 2, 3)), (3, (0, 3, None))]:
        recommendations = RecommendationTable(spark, str(tmp_path), rules_df)
        assert collect_sorted_rows(
            recommendations.refresh(
                users_df, make_scans_df(spark, (item, 0, item, 1, item))
            )
        ) == [expected_change]


def test_refresh_from_large_store_shuffles_only_rare_anchors(
    spark, tmp_path, large_store, shuffled_entries
):
    users_df = make_items_df(
        spark, [[1_999, 5_000 + key] for key in range(600)], "user_key"
    )
    recommendations = RecommendationTable(spark, str(tmp_path), large_store)
    recommendations.initialize(users_df)
    changes_df = recommendations.refresh(
        users_df, make_scans_df(spark, (1, 0, 1_500, 1, 1), (2, 1, -1_999, 1, 1))
    )
    assert collect_sorted_rows(changes_df) == [(0, -1_999, -1_500), (1, -1_999, None)]
    assert 0 < max(shuffled_entries) < 30


def test_refresh_from_large_store_fetches_only_relevant_items(
    spark, tmp_path, large_store, joined_lists
):
    user_items = [[1_500], [1_500, -1_500], [1_600], []]
    users_df = make_items_df(
        spark,
        [[*items, *range(5_000, 5_200)] for items in user_items],
        "user_key",
        "int",
    )
    recommendations = RecommendationTable(spark, str(tmp_path), large_store)
    recommendations.initialize(users_df)
    assert collect_sorted_rows(recommendations.table.read()) == [
        (0, -1_500),
        (1, None),
        (2, -1_600),
        (3, None),
    ]
    changes_df = recommendations.refresh(
        users_df,
        make_scans_df(
            spark, (1, 0, -1_500, 1, 1), (2, 2, -1_500, 1, 1), (3, 3, 1_700, 1, 1)
        ),
    )
    assert collect_sorted_rows(changes_df) == [(0, -1_500, None), (3, None, -1_700)]
    assert joined_lists and max(joined_lists) < 20
