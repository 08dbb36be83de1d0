"""Incrementally maintain an itemset store as new batches of baskets arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit, sort_array, when

from basketry.functions.thresholds import (
    DEFAULT_MIN_SUPPORT,
    validate_fraction,
    min_support_count,
)
from basketry.operators.items import item_counts, select_frequent
from basketry.operators.mining import (
    WATCH_FROM_SHARE_OF_SUPPORT,
    SearchSpace,
    pack_baskets,
)
from basketry.plans.lineage import counted, run_with_metrics
from basketry.sources.versioned import KeyedTable, VersionedTable

_TRACKING_SUPPORT_RATIO = 0.9


class IncrementalItemsets:
    """Maintains the frequent itemsets across all batches applied so far.

    Alongside the itemsets, ``folder`` stores exact counts for their *border*: every one-item extension of a frequent
    or nearly frequent itemset. Each batch updates the border counts, and the changes are upserted into the store.

    Previous batches are stored as bitmaps of the *tracked* items, those with at least half the minimum support. The
    bitmaps are read only to count the extensions of a border itemset that has become frequent. The raw baskets
    are rescanned only when an untracked item becomes frequent.

    The itemsets are committed last, so after an interruption readers still see the previous version, and reapplying
    the batch completes the update.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: float = DEFAULT_MIN_SUPPORT
    ):
        validate_fraction("min_support", min_support)
        self._min_support = min_support
        self._baskets, self._counts, self._watched, self._blocks, self._border = (
            VersionedTable(spark, f"{folder}/{name}")
            for name in ("baskets", "item_counts", "watched_items", "blocks", "border")
        )
        self.store = KeyedTable(spark, f"{folder}/itemsets", ["items"])

    def apply(self, baskets: DataFrame, delivery: int) -> None:
        """Apply a batch of baskets. ``delivery`` is the 0-based batch ID; reapplying a committed batch is a no-op."""
        expected = self.store.next_version()
        if delivery < expected:
            return
        if delivery > expected:
            raise ValueError(
                f"Delivery {expected} must be applied before delivery {delivery}"
            )
        self._baskets.commit(baskets.select("items"), delivery)
        self._counts.commit(item_counts(self._baskets.added_in(delivery)), delivery)

        total = self._total(before=delivery + 1)
        is_incremental = delivery and not self._has_unwatched_frequent_item(delivery)
        space, border = (self._add_delivery if is_incremental else self._start_over)(
            delivery, total
        )
        self._border.commit(self._closed(space, border, total), delivery, whole=True)

        is_frequent = col("freq") >= min_support_count(total, self._min_support)
        frequent = (
            self._border.read().filter(is_frequent).select(sort_array("prefix"), "freq")
        )
        existing = self.store.read() if delivery else frequent.limit(0)
        changes = _classify_changes(existing, frequent).filter("change != 'keep'")
        self.store.upsert(
            changes.selectExpr(
                "items", "new_freq AS freq", "new_freq IS NULL AS deleted"
            ),
            delivery,
        )

    def itemsets(self) -> DataFrame:
        """Return ``items, freq, baskets`` as of the latest committed batch."""
        return self.store.read().withColumn(
            "baskets", lit(self._total(self.store.next_version())).cast("bigint")
        )

    def changes(self, delivery: int) -> DataFrame:
        """Return each itemset's ``old_freq``, ``new_freq`` and ``change`` type for the given batch."""
        new = self.store.read(before=delivery + 1)
        return _classify_changes(
            self.store.read(before=delivery) if delivery else new.limit(0), new
        )

    def _total(self, before: int) -> int:
        return (
            self._counts.read(before)
            .filter(col("item").isNull())
            .agg(F.sum("freq"))
            .first()[0]
            or 0
        )

    def _has_unwatched_frequent_item(self, delivery: int) -> bool:
        """Check whether an untracked item has become frequent, which requires it to be frequent in this batch."""
        candidates = select_frequent(
            self._counts.added_in(delivery), self._min_support * _TRACKING_SUPPORT_RATIO
        )
        untracked, n_untracked = counted(
            candidates.select("item").subtract(
                self._watched.read(delivery).select("item")
            )
        )
        if not n_untracked:
            return False
        totals = (
            self._counts.read()
            .join(untracked, "item", "left_semi")
            .groupBy("item")
            .agg(F.sum("freq").alias("n"))
        )
        return not totals.filter(
            col("n") >= min_support_count(self._total(delivery + 1), self._min_support)
        ).isEmpty()

    def _add_delivery(self, delivery: int, total: int) -> tuple[SearchSpace, DataFrame]:
        blocks = pack_baskets(
            self._baskets.added_in(delivery), self._watched.read(), turn=delivery
        )
        self._blocks.commit(blocks, delivery)
        space = self._space(total)
        border = self._border.read(before=delivery)
        extended = border.filter("extended")
        return space, border.union(
            _count_extensions(
                space, self._blocks.added_in(delivery), extended, extended.count()
            )
        )

    def _start_over(self, delivery: int, total: int) -> tuple[SearchSpace, DataFrame]:
        counts = self._counts.read().groupBy("item").agg(F.sum("freq").alias("freq"))
        tracked_items = select_frequent(
            counts, self._min_support * WATCH_FROM_SHARE_OF_SUPPORT
        )
        self._watched.commit(tracked_items.select("item", "freq"), delivery, whole=True)
        self._blocks.commit(
            pack_baskets(self._baskets.read(), self._watched.read()),
            delivery,
            whole=True,
        )

        candidate_space = self._space(
            total, min_support_count(total, self._min_support * _TRACKING_SUPPORT_RATIO)
        )
        candidates, n_candidates = candidate_space.guess(self._blocks.read())
        space = self._space(total)
        return space, _count_extensions(
            space, self._blocks.read(), candidates, n_candidates
        )

    def _closed(self, space: SearchSpace, border: DataFrame, total: int) -> DataFrame:
        """Aggregate the border counts and extend frequent itemsets over all batches until none remain unextended."""
        needs_extension = ~col("extended") & (
            col("freq") >= min_support_count(total, self._min_support)
        )
        while True:
            border = border.groupBy("prefix").agg(
                F.sum("freq").alias("freq"), bool_or("extended").alias("extended")
            )
            border, metrics = run_with_metrics(border, open=count_if(needs_extension))
            if not metrics["open"]:
                return border
            border = border.union(
                _count_extensions(
                    space,
                    self._blocks.read(),
                    border.filter(needs_extension),
                    metrics["open"],
                )
            )

    def _space(self, total: int, min_count: int = 1) -> SearchSpace:
        """Build the search space from the tracked items' counts at selection time, keeping prefix order stable."""
        constant_cols = {
            "baskets": lit(total).cast("bigint"),
            "min_count": lit(min_count).cast("bigint"),
        }
        return SearchSpace(self._watched.read().withColumns(constant_cols))


def _count_extensions(
    space: SearchSpace, blocks: DataFrame, prefixes: DataFrame, n_prefixes: int
) -> DataFrame:
    """Return ``prefix, freq, extended``: extension counts in the blocks, plus a row marking each prefix as extended."""
    extensions = space.extend(blocks, space.as_prefixes(prefixes), n_prefixes).select(
        "prefix", "freq", "extended"
    )
    return extensions.union(prefixes.select("prefix", lit(0), lit(True)))


def _classify_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    old_freq = col("old_freq")
    new_freq = col("new_freq")
    change_type = (
        when(old_freq.isNull(), "insert")
        .when(new_freq.isNull(), "delete")
        .when(old_freq != new_freq, "update")
        .otherwise("keep")
    )
    joined = old.toDF("items", "old_freq").join(
        new.toDF("items", "new_freq"), "items", "full"
    )
    return joined.withColumn("change", change_type)
