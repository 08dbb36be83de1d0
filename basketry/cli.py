"""Mine frequent itemsets and association rules from baskets, and recommend an item to every user."""

import argparse
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from basketry.functions.formats import ITEMSET_STYLES
from basketry.functions.thresholds import DEFAULT_MIN_CONFIDENCE, DEFAULT_MIN_SUPPORT
from basketry.jobs import chain
from basketry.jobs.comparison import compare_folders
from basketry.jobs.stages import JobOptions, StageReport
from basketry.operators.baskets import search_baskets
from basketry.operators.itemsets import filter_valid_itemsets
from basketry.operators.parsing import parse_lines
from basketry.operators.profile import LENGTH_BOUNDS, length_histogram, profile_baskets
from basketry.operators.rules import filter_valid_rules
from basketry.session import build_session
from basketry.sources.basket_files import read_tokens
from basketry.sources.stores import load_itemsets, load_rules
from basketry.sources.text import export_itemsets, export_rules, read_lines

_PATH_HELP = {
    "input_dir": f"folder or wildcard with the basket file {chain.BASKET_FILE} and the user file {chain.USER_FILE}",
    "output_dir": f"folder for {chain.ITEMSET_EXPORT}/ and {chain.RECOMMENDATION_EXPORT}/",
    "work_dir": "folder for the itemset store, the rule store, the quarantine and checkpoints",
    "itemset_store": "Parquet folder of itemsets",
    "rule_store": "Parquet folder of rules",
    "lines": "text file or folder with one basket or user per line",
    "target": "text folder to write",
    "baseline": "trusted text folder",
    "other": "text folder to check",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. The exit code is 1 for invalid input or mismatched results, and 2 for invalid arguments."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        option_values = {
            field.name: getattr(args, field.name)
            for field in fields(JobOptions)
            if field.name in args
        }
        args.options = JobOptions(**option_values)
    except ValueError as error:
        parser.error(str(error))

    spark = build_session(args.app_name)
    if "work_dir" in args and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(f"{args.work_dir}/checkpoints")
    try:
        return args.run(spark, args) or 0
    except (ValueError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        print(f"basketry: {error}", file=sys.stderr)
        return 1


def _run_pipeline(spark: SparkSession, given: argparse.Namespace) -> None:
    """Run the full pipeline: itemsets, rules and recommendations."""
    _print_reports(
        chain.run_mine_and_recommend_job(spark, *_get_job_dirs(given), given.options)
    )


def _mine(spark: SparkSession, given: argparse.Namespace) -> None:
    """Mine the itemsets and derive the rules."""
    _print_reports(chain.run_mining_job(spark, *_get_job_dirs(given), given.options))


def _rules(spark: SparkSession, given: argparse.Namespace) -> None:
    """Derive the rules from an itemset store."""
    _print_reports(
        chain.rules_job(spark, given.itemset_store, given.work_dir, given.options)
    )


def _recommend(spark: SparkSession, given: argparse.Namespace) -> None:
    """Generate recommendations from a rule store."""
    _print_reports(
        chain.run_recommendation_job(
            spark, *_get_job_dirs(given), given.options, given.rule_store
        )
    )


def _export_itemsets(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write an itemset store as text."""
    itemsets = filter_valid_itemsets(load_itemsets(spark, given.itemset_store))
    print(
        f"{export_itemsets(itemsets, given.target, given.style, given.overwrite)} itemsets"
    )


def _export_rules(spark: SparkSession, given: argparse.Namespace) -> None:
    """Write a rule store as text."""
    print(
        f"{export_rules(filter_valid_rules(load_rules(spark, given.rule_store)), given.target, given.overwrite)} rules"
    )


def _profile(spark: SparkSession, given: argparse.Namespace) -> None:
    """Show the size, the number of items and the line lengths of a file."""
    profile_baskets(parse_lines(read_lines(spark, given.lines))).show()


def _histogram(spark: SparkSession, given: argparse.Namespace) -> None:
    """Count the lines of a file by length."""
    length_histogram(read_tokens(spark, given.lines), given.bounds).show(
        len(given.bounds) + 1
    )


def _search(spark: SparkSession, given: argparse.Namespace) -> None:
    """Count the lines that contain all required tokens and no excluded tokens."""
    print(
        search_baskets(
            read_tokens(spark, given.lines), given.all_of, given.none_of
        ).count()
    )


def _compare(spark: SparkSession, given: argparse.Namespace) -> int:
    """Compare an output directory against a baseline."""
    result = (
        compare_folders(spark, given.baseline, given.other).drop("run_name").first()
    )
    print(
        ", ".join(
            f"{name}: {value}"
            for name, value in result.asDict().items()
            if value is not None
        )
    )
    return int(result.verdict != "equal")


def _get_job_dirs(given: argparse.Namespace) -> tuple[str, str, str]:
    return given.input_dir, given.output_dir, given.work_dir


def _print_reports(reports: Sequence[StageReport]) -> None:
    for report in reports:
        timing = "reused" if report.reused else f"{report.seconds:.1f} s"
        print(
            f"{report.stage}: {report.records} written, {report.quarantined} quarantined, {timing}"
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="basketry", description=__doc__)
    parser.add_argument("--app-name", default="basketry")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_HELP[path_arg])
        return subparser

    dirs = ("input_dir", "output_dir", "work_dir")
    run = add_command("run", _run_pipeline, *dirs)
    mine = add_command("mine", _mine, *dirs)
    rules = add_command("rules", _rules, "itemset_store", "work_dir")
    recommend = add_command("recommend", _recommend, *dirs)
    itemset_export = add_command(
        "export-itemsets", _export_itemsets, "itemset_store", "target"
    )
    rule_export = add_command("export-rules", _export_rules, "rule_store", "target")
    add_command("profile", _profile, "lines")
    histogram = add_command("histogram", _histogram, "lines")
    search = add_command("search", _search, "lines")
    add_command("compare", _compare, "baseline", "other")

    for job in (run, mine):
        job.add_argument(
            "--min-support",
            type=float,
            default=DEFAULT_MIN_SUPPORT,
            help="default: %(default)s",
        )
        job.add_argument(
            "--num-partitions",
            type=int,
            help="counting tasks; sized from the data by default",
        )
    for job in (run, recommend):
        job.add_argument(
            "--match-partitions",
            type=int,
            help="matching tasks; one per file split by default",
        )
    for job in (run, mine, rules):
        job.add_argument(
            "--min-confidence",
            type=float,
            default=DEFAULT_MIN_CONFIDENCE,
            help="default: %(default)s",
        )
    for job in (run, mine, rules, recommend):
        job.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad input instead of quarantining it",
        )
        job.add_argument(
            "--resume",
            action="store_true",
            help="keep finished stages and redo the others",
        )
    for job in (run, mine, rules, recommend, itemset_export, rule_export):
        job.add_argument(
            "--overwrite", action="store_true", help="replace existing outputs"
        )
    recommend.add_argument(
        "--rule-store", help="default: the one in the working folder"
    )
    itemset_export.add_argument("--style", choices=ITEMSET_STYLES, default="counted")
    histogram.add_argument(
        "--bounds",
        type=int,
        nargs="+",
        default=LENGTH_BOUNDS,
        help="rising upper bounds",
    )
    search.add_argument("--all-of", nargs="+", default=(), metavar="TOKEN")
    search.add_argument("--none-of", nargs="+", default=(), metavar="TOKEN")
    return parser
