"""Item selection for maximum basket coverage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, count, desc

from basketry.functions.sets import item_type
from basketry.operators.items import item_counts
from basketry.plans.lineage import materialize, run_with_metrics
from basketry.plans.sizing import create_local_df

_REWRITE_THRESHOLD_RATIO = 0.25


def greedy_item_coverage(baskets: DataFrame, k: int) -> DataFrame:
    """Select up to ``k`` items using the greedy maximum coverage algorithm.

    Each iteration selects the most frequent item in the uncovered baskets, breaking ties by the smallest item.
    The uncovered baskets are materialized whenever they drop to a small fraction of the rows being scanned,
    so later iterations read less data.

    Returns one row per selected item with columns ``position``, ``item``, ``gained`` (newly covered baskets),
    ``covered`` (cumulative covered baskets) and ``share`` (cumulative fraction of baskets covered).
    """
    uncovered_df, metrics = run_with_metrics(
        baskets.select("items").dropna(), total=count("*")
    )
    total_count = materialized_count = metrics["total"]
    selected_rows, covered_count = [], 0
    while len(selected_rows) < k and covered_count < total_count:
        if total_count - covered_count <= _REWRITE_THRESHOLD_RATIO * materialized_count:
            uncovered_df = materialize(uncovered_df.hint("rebalance"))
            materialized_count = total_count - covered_count
        top_row = (
            item_counts(uncovered_df)
            .dropna(subset="item")
            .orderBy(desc("freq"), "item")
            .first()
        )
        if top_row is None:
            break
        covered_count += top_row.freq
        selected_rows.append(
            (
                len(selected_rows),
                top_row.item,
                top_row.freq,
                covered_count,
                covered_count / total_count,
            )
        )
        uncovered_df = uncovered_df.filter(~array_contains("items", top_row.item))
    schema = f"position int, item {item_type(baskets).simpleString()}, gained bigint, covered bigint, share double"
    return create_local_df(baskets.sparkSession, selected_rows, schema)
