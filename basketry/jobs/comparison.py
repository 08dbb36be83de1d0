"""Compare exported results against a baseline run."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from basketry.operators.compare import BASELINE, compare_runs, diff_itemsets
from basketry.operators.parsing import parse_itemset_lines
from basketry.plans.sizing import create_local_df
from basketry.sources.tables import write_table
from basketry.sources.text import read_numbered_lines

log = logging.getLogger(__name__)


def compare_folders(
    spark: SparkSession, baseline_path: str, run_path: str
) -> DataFrame:
    """Compare two directories of text output using `compare_runs`."""
    baseline = read_numbered_lines(spark, baseline_path).withColumn(
        "run_name", lit(BASELINE)
    )
    run = read_numbered_lines(spark, run_path).withColumn("run_name", lit("run"))
    return compare_runs(
        baseline.union(run), runs=create_local_df(spark, [("run",)], "run_name string")
    )


def diff_exports(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Run `diff_itemsets` on the exported ``line`` rows of each ``run_name``. Malformed lines are quarantined."""
    parsed = parse_itemset_lines(lines)
    n_malformed = write_table(
        parsed.filter(col("items").isNull()).select(lines.columns), quarantine_path
    )
    log.info("Quarantined %d unreadable lines", n_malformed)
    return diff_itemsets(parsed)
