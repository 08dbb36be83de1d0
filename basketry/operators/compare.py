"""Compare the outputs of multiple runs against a baseline run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    sequence,
    when,
)

from basketry.plans.lineage import materialize, run_with_metrics
from basketry.plans.ordering import with_position
from basketry.plans.sizing import prepare_lookup, broadcast_if_small, total_bytes

BASELINE = "baseline"


def number_run_lines(lines: DataFrame) -> DataFrame:
    """Return ``run_name, position, line``, numbering each run from 0 in ``file_name``, ``byte_offset`` order.

    Lines are numbered globally and then offset per run, because a window partitioned by run would process each run
    in a single task.
    """
    numbered = with_position(lines, ["run_name", "file_name", "byte_offset"])
    run_offsets = numbered.groupBy("run_name").agg(F.min("position").alias("start"))
    position = col("position") - col("start")
    return numbered.join(prepare_lookup(run_offsets), "run_name").select(
        "run_name", position.alias("position"), "line"
    )


def compare_runs(
    lines: DataFrame, baseline: str = BASELINE, runs: DataFrame | None = None
) -> DataFrame:
    """Compare ``run_name, position, line`` rows against the baseline and return one result per run.

    If some runs may be empty, pass ``runs`` to get one result per ``run_name`` in it.

    The ``verdict`` is the first that applies of ``count_differs``, ``line_differs`` (with ``first_difference``) and
    ``equal``. ``only_baseline`` and ``only_run`` count unmatched lines, ignoring order (a multiset difference).
    ``lines`` is scanned several times; the output of `number_run_lines` is already materialized.
    """
    baseline_df = lines.filter(col("run_name") == baseline)
    runs_df = lines.filter(col("run_name") != baseline)
    is_match = col("line").eqNullSafe(col("expected"))

    first_differences = (
        runs_df.join(
            baseline_df.select("position", col("line").alias("expected")), "position"
        )
        .filter(~is_match)
        .groupBy("run_name")
        .agg(F.min("position").alias("difference"))
    )
    baseline_counts = baseline_df.groupBy(col("line").alias("expected")).agg(
        count("*").alias("times")
    )
    matched_count = least("count", coalesce("times", lit(0)))
    line_counts = (
        runs_df.groupBy("run_name", "line")
        .count()
        .join(baseline_counts, is_match, "left")
        .groupBy("run_name")
        .agg(F.sum("count").alias("run_lines"), F.sum(matched_count).alias("paired"))
    )
    if runs is not None:
        line_counts = runs.join(line_counts, "run_name", "left").fillna(0)

    counts_match = col("baseline_lines") == col("run_lines")
    verdict = (
        when(~counts_match, "count_differs")
        .when(col("difference").isNull(), "equal")
        .otherwise("line_differs")
    )
    return (
        line_counts.join(first_differences, "run_name", "left")
        .withColumn("baseline_lines", baseline_df.agg(count("*")).scalar())
        .select(
            "run_name",
            verdict.alias("verdict"),
            "baseline_lines",
            "run_lines",
            when(counts_match, col("difference")).alias("first_difference"),
            (col("baseline_lines") - col("paired")).alias("only_baseline"),
            (col("run_lines") - col("paired")).alias("only_run"),
        )
    )


def diff_itemsets(itemsets: DataFrame, baseline: str = BASELINE) -> DataFrame:
    """Diff ``run_name, items, freq`` rows against the baseline, reporting ``missing``, ``extra`` or ``count`` changes.

    Duplicate itemsets keep the highest count. Rows with null ``items`` only indicate that their run exists.
    """
    deduplicated = materialize(
        itemsets.groupBy("run_name", "items").agg(F.max("freq").alias("freq"))
    )
    runs = with_position(
        deduplicated.select("run_name").filter(col("run_name") != baseline).distinct(),
        ["run_name"],
        "run",
    )
    runs, metrics = run_with_metrics(runs, last=F.max("run"), size=total_bytes(runs))
    runs = broadcast_if_small(runs, metrics["size"])

    deduplicated = deduplicated.dropna(subset="items")
    actual = deduplicated.join(runs, "run_name").select(
        "run", "items", col("freq").alias("run_freq")
    )
    baseline_df = deduplicated.filter(col("run_name") == baseline).select(
        "items", col("freq").alias("baseline_freq")
    )
    expected = baseline_df.withColumn(
        "run", explode(sequence(lit(0), lit(metrics["last"] or 0)))
    )

    baseline_freq = col("baseline_freq")
    run_freq = col("run_freq")
    change = (
        when(run_freq.isNull(), "missing")
        .when(baseline_freq.isNull(), "extra")
        .otherwise("count")
    )
    mismatches = expected.join(actual, ["run", "items"], "full").filter(
        ~baseline_freq.eqNullSafe(run_freq)
    )
    return mismatches.join(runs, "run").select(
        "run_name", "items", change.alias("change"), baseline_freq, run_freq
    )
