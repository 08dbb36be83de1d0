"""The basket-to-recommendation pipeline, run end to end or as separate jobs.

    input/D.dat -> output/Freq, work/itemsets -> work/rules -> output/Rec, work/answers
                                                 input/U.dat ----^

The input directory may be a glob such as ``in/2025-*``. Invalid rows are written to ``work/quarantine`` with a
rejection reason. Invalid text lines also include their source file and line number.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from basketry.jobs.stages import JobOptions, Stage, StageReport, run_stages
from basketry.operators.itemsets import (
    canonicalize_itemsets,
    find_invalid_itemsets,
    sort_items_rarest_first,
)
from basketry.operators.mining import frequent_itemsets
from basketry.operators.parsing import (
    raise_on_invalid_rows,
    find_invalid_lines,
    parse_baskets,
    parse_users,
)
from basketry.operators.recommend import Recommender
from basketry.operators.rules import (
    association_rules,
    filter_valid_rules,
    validate_rules,
)
from basketry.plans.lineage import counted
from basketry.sources.stores import load_itemsets, load_rules, save_itemsets, save_rules
from basketry.sources.tables import write_table
from basketry.sources.text import (
    export_itemsets,
    export_recommendations,
    read_invalid_lines,
    read_lines,
    read_lines_with_location,
)

# Paths relative to the input, output and working directories.
BASKET_FILE, USER_FILE = "D.dat", "U.dat"
ITEMSET_EXPORT = "Freq"
RECOMMENDATION_EXPORT = "Rec"
ITEMSET_STORE = "itemsets"
RULE_STORE = "rules"
ANSWER_TABLE = "answers"
QUARANTINE = "quarantine"


def run_mining_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    work_dir: str,
    options: JobOptions = JobOptions(),
) -> list[StageReport]:
    """Mine the basket file and write the sorted itemset export, the itemset store and the rule store."""
    return run_stages(
        spark,
        _build_mining_stages(spark, input_dir, output_dir, work_dir, options),
        work_dir,
        options,
    )


def rules_job(
    spark: SparkSession,
    itemset_store: str,
    work_dir: str,
    options: JobOptions = JobOptions(),
) -> list[StageReport]:
    """Build the rule store from an existing itemset store without mining again."""
    return run_stages(
        spark,
        [_build_rule_stage(spark, itemset_store, work_dir, options)],
        work_dir,
        options,
    )


def run_recommendation_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    work_dir: str,
    options: JobOptions = JobOptions(),
    rule_store: str | None = None,
) -> list[StageReport]:
    """Write one recommendation per line of the user file. ``rule_store`` defaults to the store in ``work_dir``."""
    rule_store = rule_store or f"{work_dir}/{RULE_STORE}"
    stage = _build_recommendation_stage(
        spark, rule_store, input_dir, output_dir, work_dir, options
    )
    return run_stages(spark, [stage], work_dir, options)


def run_mine_and_recommend_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    work_dir: str,
    options: JobOptions = JobOptions(),
) -> list[StageReport]:
    """Run the full pipeline."""
    stages = [
        *_build_mining_stages(spark, input_dir, output_dir, work_dir, options),
        _build_recommendation_stage(
            spark, f"{work_dir}/{RULE_STORE}", input_dir, output_dir, work_dir, options
        ),
    ]
    return run_stages(spark, stages, work_dir, options)


def _build_mining_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    work_dir: str,
    options: JobOptions,
) -> list[Stage]:
    basket_file = f"{input_dir}/{BASKET_FILE}"
    export_path = f"{output_dir}/{ITEMSET_EXPORT}"
    store_path = f"{work_dir}/{ITEMSET_STORE}"
    quarantine_path = f"{work_dir}/{QUARANTINE}/baskets"

    def run() -> tuple[int, int]:
        lines = read_lines(spark, basket_file)
        n_invalid = _set_aside(
            read_invalid_lines(spark, basket_file),
            "basket line",
            quarantine_path,
            options,
        )
        itemsets = frequent_itemsets(
            parse_baskets(lines),
            options.min_support,
            num_partitions=options.num_partitions,
        )
        save_itemsets(itemsets, store_path, options.may_replace)
        return (
            export_itemsets(
                sort_items_rarest_first(itemsets),
                export_path,
                overwrite=options.may_replace,
            ),
            n_invalid,
        )

    parameters = {"min_support": options.min_support, "strict": options.strict}
    mining_stage = Stage(
        "itemsets",
        [basket_file],
        [export_path, store_path, quarantine_path],
        parameters,
        run,
    )
    return [mining_stage, _build_rule_stage(spark, store_path, work_dir, options)]


def _build_rule_stage(
    spark: SparkSession, itemset_store: str, work_dir: str, options: JobOptions
) -> Stage:
    store_path = f"{work_dir}/{RULE_STORE}"
    quarantine_path = f"{work_dir}/{QUARANTINE}/itemsets"

    def run() -> tuple[int, int]:
        source = _RowCountingStore(load_itemsets(spark, itemset_store))
        itemsets, n_itemsets = counted(canonicalize_itemsets(source.rows))
        n_invalid = _set_aside(
            find_invalid_itemsets(source.suspects(n_itemsets)),
            "itemset",
            quarantine_path,
            options,
        )
        rules = association_rules(itemsets, options.min_confidence)
        return save_rules(rules, store_path, options.may_replace), n_invalid

    parameters = {"min_confidence": options.min_confidence, "strict": options.strict}
    return Stage(
        "rules", [itemset_store], [store_path, quarantine_path], parameters, run
    )


def _build_recommendation_stage(
    spark: SparkSession,
    rule_store: str,
    input_dir: str,
    output_dir: str,
    work_dir: str,
    options: JobOptions,
) -> Stage:
    user_file = f"{input_dir}/{USER_FILE}"
    export_path = f"{output_dir}/{RECOMMENDATION_EXPORT}"
    table_path = f"{work_dir}/{ANSWER_TABLE}"
    bad_rules_path, bad_users_path = (
        f"{work_dir}/{QUARANTINE}/{name}" for name in ("rules", "users")
    )

    def run() -> tuple[int, int]:
        source = _RowCountingStore(load_rules(spark, rule_store))
        n_partitions = options.match_partitions
        recommender = Recommender(
            filter_valid_rules(source.rows), min_lanes=n_partitions
        )
        n_invalid = _set_aside(
            validate_rules(source.suspects(recommender.n_rules)),
            "rule",
            bad_rules_path,
            options,
        )
        lines = read_lines_with_location(spark, user_file)
        n_invalid += _set_aside(
            find_invalid_lines(lines, allow_repeats=True),
            "user line",
            bad_users_path,
            options,
        )
        lines = lines.select("position", "line")
        users = parse_users(
            lines.repartition(n_partitions, "position") if n_partitions else lines
        ).drop("well_formed")
        recommendations = recommender.recommend(users, key="position")
        write_table(recommendations, table_path, options.may_replace)
        recommendations = spark.read.schema(recommendations.schema).parquet(table_path)
        return (
            export_recommendations(
                recommendations, export_path, "position", options.may_replace
            ),
            n_invalid,
        )

    inputs = [rule_store, user_file]
    outputs = [export_path, table_path, bad_rules_path, bad_users_path]
    return Stage("recommendations", inputs, outputs, {"strict": options.strict}, run)


class _RowCountingStore:
    """Counts a store's ``rows`` as they are read, so the validation scan can be skipped when all are valid."""

    def __init__(self, stored: DataFrame):
        self._stored, self._seen = stored, Observation()
        self.rows = stored.observe(self._seen, count("*").alias("rows"))

    def suspects(self, kept: int) -> DataFrame:
        """Return the rows to validate: none if the valid row count ``kept`` matches the observed count, otherwise all.

        Call this only after an action has read ``rows``.
        """
        # If every row is filtered out, Spark prunes the scan and its observed count from the final plan.
        return (
            self._stored.limit(0)
            if kept and kept == self._seen.get["rows"]
            else self._stored
        )


def _set_aside(faults: DataFrame, what: str, path: str, options: JobOptions) -> int:
    if options.strict:
        raise_on_invalid_rows(faults, what)
        faults = faults.limit(0)
    return write_table(faults, path, options.may_replace)
