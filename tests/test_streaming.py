"""Streaming job tests. Jobs restart for each batch, and the second batch fails once between write and commit."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from basketry.operators.mining import pack_baskets
from basketry.operators.purchases import purchases
from basketry.operators.timeline import build_offer_timeline
from basketry.plans.sizing import create_local_df
from basketry.sources.tables import SCHEMAS
from basketry.sources.versioned import VersionedTable
from basketry.streaming.baskets import (
    BasketIngest,
    FrequentItemFeed,
    RuleMonitor,
    WindowItemsets,
)
from basketry.streaming.job import read_stream
from basketry.streaming.recommendations import ReceiptSuggestions, UserRecommendations
from basketry.streaming.scans import DailyTopItems, OfferConversions, VisitBaskets
from tests.plain import collect_sorted_rows
from tests.warehouses import write_rows

MONDAY = datetime(2025, 4, 7)
TICK = timedelta(microseconds=1)
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a function that runs a job over micro-batches, given per table as lists of rows."""

    def run(job, combine=lambda stream: stream, **tables):
        original_apply = job.apply

        def apply_then_fail(batch_df, version):
            original_apply(batch_df, version)
            raise InterruptedError

        for table in tables:
            (tmp_path / table).mkdir()
        stream = combine(
            *(read_stream(spark, str(tmp_path / table), table) for table in tables)
        )
        for batch_index, batch in enumerate(zip(*tables.values())):
            for table, rows in zip(tables, batch):
                write_rows(tmp_path / table / f"{batch_index}.parquet", table, rows)
            if batch_index == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="InterruptedError"
                ):
                    patch.setattr(job, "apply", apply_then_fail)
                    job.start(stream, state_partitions=2).awaitTermination()
            job.start(stream, state_partitions=2).awaitTermination()
        return job

    return run


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def rules(spark):
    return create_local_df(
        spark,
        [(1, [1], 2, 0.9), (2, [2, 1], 3, 0.8), (3, [1], 1, 1.0)],
        SCHEMAS["stored_rules"],
    )


def basket(basket_id, line, sold_at=MONDAY):
    return basket_id, None, sold_at, MONDAY + 2 * DAY, line


def scan(
    event_id, item, event_time=MONDAY, user=1, receipt=1, quantity=1, received_at=None
):
    return (
        event_id,
        receipt,
        user,
        item,
        quantity,
        event_time,
        received_at or event_time,
    )


def test_ingest(spark, feed, folder):
    batches = [
        [basket(1, "1 2"), basket(2, None)],
        [basket(3, "1 2"), basket(4, "7 007"), basket(5, "4 5 6", sold_at=None)],
    ]
    job = feed(BasketIngest(spark, folder), basket_lines=batches)
    assert collect_sorted_rows(job.summary()) == [
        (date(2025, 4, 7), "accepted", 2, 4),
        (date(2025, 4, 7), "malformed", 1, 0),
        (date(2025, 4, 7), "repeated_item", 1, 0),
        (date(2025, 4, 9), "accepted", 1, 3),
    ]
    assert collect_sorted_rows(job.quarantine.read(), "basket_id", "line") == [
        (2, None),
        (4, "7 007"),
    ]


def test_frequent_items_are_added_and_removed_by_cumulative_support(
    spark, feed, folder
):
    lines = [["1 2 3", "1 3", "1 3", "3"], ["2", "2", "x"], ["2", "9"]]
    batches = [[basket(0, line) for line in batch_lines] for batch_lines in lines]
    job = feed(FrequentItemFeed(spark, folder, 0.5), basket_lines=batches)
    assert collect_sorted_rows(job.frequent.read(before=1), "item") == [(1,), (3,)]
    assert collect_sorted_rows(job.frequent.read()) == [(2, 4, 0.5), (3, 4, 0.5)]


def test_late_baskets_overwrite_only_affected_windows(spark, feed, folder):
    sunday = MONDAY - TICK
    far_future = MONDAY + 70 * DAY
    batches = [
        [
            basket(1, "1 2", sunday),
            basket(2, "1", MONDAY),
            basket(3, "8", far_future),
            basket(4, "1", None),
        ],
        [basket(5, "5", sunday), basket(6, "6", sunday)],
    ]
    job = feed(
        WindowItemsets(spark, folder, min_support=0.5, min_count=1),
        basket_lines=batches,
    )
    assert collect_sorted_rows(job.itemsets.read()) == [
        (date(2025, 3, 31), (1,), 2, 4),
        (date(2025, 4, 7), (1,), 1, 1),
        (date(2025, 6, 9), (8,), 1, 1),
        (date(2025, 6, 16), (8,), 1, 1),
    ]


def test_old_baskets_are_repacked_only_when_an_item_becomes_frequent(
    spark, feed, folder, monkeypatch
):
    packed_counts = {}

    def spy_pack_baskets(baskets_df, *args, turn):
        packed_counts[turn] = baskets_df.count()
        return pack_baskets(baskets_df, *args, turn=turn)

    monkeypatch.setattr("basketry.streaming.baskets.pack_baskets", spy_pack_baskets)
    lines = [["1 2"] * 9 + ["1 3"], ["1 2"], ["1 3"] * 9, ["3"]]
    batches = [[basket(0, line) for line in batch_lines] for batch_lines in lines]
    job = feed(
        WindowItemsets(spark, folder, weeks=1, min_support=0.4, min_count=1),
        basket_lines=batches,
    )
    assert packed_counts == {0: 10, 1: 1, 2: 20, 3: 1}
    assert dict(collect_sorted_rows(job.itemsets.read(), "items", "freq")) == {
        (1,): 20,
        (2,): 10,
        (3,): 11,
        (1, 2): 10,
        (1, 3): 10,
    }


def test_rule_monitor(spark, feed, folder, rules):
    batches = [
        [basket(1, "1 2"), basket(2, "1 2 3", MONDAY - TICK)],
        [basket(3, "1"), basket(4, "1", None)],
    ]
    job = feed(RuleMonitor(spark, folder, rules, min_held=2), basket_lines=batches)
    assert collect_sorted_rows(job.weeks.read()) == [
        (1, date(2025, 3, 31), 1, 1, 1.0, False),
        (1, date(2025, 4, 7), 2, 1, 0.5, True),
        (2, date(2025, 3, 31), 1, 1, 1.0, False),
        (2, date(2025, 4, 7), 1, 0, 0.0, False),
    ]


def test_rule_monitor_with_large_store_shuffles_only_rare_join_keys(
    spark, feed, folder, large_store, shuffled_entries
):
    batches = [
        [basket(key, f"1999 {5_000 + key}") for key in range(600)],
        [basket(600, "1500 1999 -1999")],
    ]
    job = feed(RuleMonitor(spark, folder, large_store), basket_lines=batches)
    assert collect_sorted_rows(job.weeks.read(), "rule_id", "held", "confirmed") == [
        (1_500, 1, 0),
        (1_999, 601, 1),
    ]
    assert 0 < max(shuffled_entries) < 30


def test_rule_monitor_with_large_store_fetches_only_relevant_items(
    spark, feed, folder, large_store, joined_lists
):
    multi_item_rule_df = create_local_df(
        spark, [(3_000, [7_001, 7_002], 7_003, 0.9)], SCHEMAS["stored_rules"]
    )
    unrelated_items = " ".join(map(str, range(5_000, 5_200)))
    lines = ["1500", "1500 -1500", "7001", "7002 7003", "7001 7002", "7001 7002 7003"]
    batches = [
        [basket(key, f"{line} {unrelated_items}") for key, line in enumerate(lines)]
    ]
    job = feed(
        RuleMonitor(spark, folder, large_store.union(multi_item_rule_df)),
        basket_lines=batches,
    )
    assert collect_sorted_rows(job.weeks.read(), "rule_id", "held", "confirmed") == [
        (1_500, 2, 1),
        (3_000, 2, 1),
    ]
    assert 0 < max(joined_lists) < 20


def test_user_recommendations(spark, feed, folder, rules):
    job = feed(
        UserRecommendations(spark, folder, rules),
        user_lines=[[(1, "1 1"), (2, None)], [(3, "2 1")]],
    )
    assert collect_sorted_rows(job.answers.read()) == [
        (1, 2, 0.9),
        (2, 0, None),
        (3, 3, 0.8),
    ]


def test_suggestion_is_replaced_after_suggested_item_is_scanned(
    spark, feed, folder, rules
):
    batches = [
        [scan(1, 1), scan(2, 1, receipt=2), scan(3, 1, receipt=3, quantity=-1)],
        [scan(4, 2), scan(1, 1), scan(5, 2, receipt=2), scan(6, 3, receipt=2)],
    ]
    job = feed(ReceiptSuggestions(spark, folder, rules), purchase_log=batches)
    assert collect_sorted_rows(job.suggestions.read()) == [
        (1, 2, 3, 0.8),
        (2, 3, 0, None),
    ]


def test_daily_top_items_deduplicates_and_quarantines_late_events(spark, feed, folder):
    just_in_time = MONDAY + DAY
    too_late = MONDAY + DAY + TICK
    batches = [
        [scan(1, 5, quantity=2), scan(2, 6), scan(3, 7, user=None)],
        [
            scan(1, 5, quantity=2),
            scan(4, 7, quantity=2, received_at=just_in_time),
            scan(5, 6, received_at=too_late),
        ],
    ]
    job = feed(DailyTopItems(spark, folder, k=2), purchase_log=batches)
    assert collect_sorted_rows(
        job.top.read(), "position", "item", "units", "receipts"
    ) == [(0, 7, 3, 1), (1, 5, 2, 1)]
    assert collect_sorted_rows(job.late.read(), "event_id") == [(5,)]


def test_daily_top_items_updates_totals_only_for_items_in_batch(spark, feed, folder):
    batches = [
        [scan(item, item, quantity=item) for item in range(1, 10)],
        [scan(1, 1), scan(20, 1, quantity=4), scan(21, 1, quantity=4, receipt=2)],
        [scan(22, 1, MONDAY + DAY)],
    ]
    job = feed(DailyTopItems(spark, folder, k=3), purchase_log=batches)
    top_items = [
        row[1:]
        for row in collect_sorted_rows(
            job.top.read(), "sold_on", "position", "item", "units", "receipts"
        )
    ]
    assert top_items == [(0, 1, 9, 2), (1, 9, 9, 1), (2, 8, 8, 1), (0, 1, 1, 1)]
    assert [
        VersionedTable(spark, f"{folder}/{name}").added_in(1).count()
        for name in ("sales", "totals")
    ] == [2, 1]


def test_delayed_scan_merges_two_visits_across_midnight(spark, feed, folder):
    before = MONDAY - 30 * MINUTE
    after = MONDAY + 30 * MINUTE
    batches = [
        [
            scan(2, 5, before),
            scan(3, 6, after),
            scan(4, 5, after + 30 * MINUTE + TICK),
            scan(5, 5, user=2),
        ],
        [
            scan(1, 5, MONDAY, received_at=MONDAY + DAY),
            scan(3, 6, after),
            scan(6, 9, before, received_at=after + DAY),
        ],
        [scan(7, 1, MONDAY + 9 * DAY, user=2)],
        [scan(2, 5, before), scan(0, 4, user=2)],
    ]
    job = feed(VisitBaskets(spark, folder), purchase_log=batches)
    assert collect_sorted_rows(job.baskets()) == [
        (1, 2, 3600, 3, (5, 6)),
        (1, 4, 0, 1, (5,)),
        (2, 0, 0, 2, (4, 5)),
        (2, 7, 0, 1, (1,)),
    ]
    assert collect_sorted_rows(job.late.read(), "event_id") == [(6,)]


def test_offer_conversions_handles_out_of_order_events(spark, feed, folder):
    def make_offer(offer_id, event_time, user=1):
        return offer_id, user, 5, "web", 1, event_time, event_time, None

    job = feed(
        OfferConversions(spark, folder),
        lambda offers_df, scans_df: build_offer_timeline(
            offers_df, purchases(scans_df)
        ),
        offer_log=[
            [
                make_offer(1, MONDAY),
                make_offer(2, MONDAY - TICK),
                make_offer(3, MONDAY, user=None),
                make_offer(4, MONDAY, user=2),
            ],
            [make_offer(5, MONDAY + DAY), make_offer(1, MONDAY)],
            [],
        ],
        purchase_log=[
            [
                scan(11, 5, MONDAY + DAY),
                scan(12, 5, MONDAY + 90 * MINUTE, user=2),
                scan(13, 5, user=None),
            ],
            [scan(10, 5, MONDAY + DAY), scan(14, 5, MONDAY - TICK, user=2)],
            [scan(15, 5, MONDAY + MINUTE - TICK, user=2)],
        ],
    )
    assert collect_sorted_rows(job.offers.read()) == [
        (1, 10, 86_400),
        (2, None, None),
        (3, None, None),
        (4, 15, 59),
        (5, 10, 0),
    ]
