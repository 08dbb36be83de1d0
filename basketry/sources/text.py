"""Text readers and writers. An input path is a file, directory or glob pattern; files are ordered by name."""

from collections import Counter
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from basketry.functions.formats import (
    ITEMSET_STYLES,
    NO_RECOMMENDATION,
    format_itemset,
    format_rule,
)
from basketry.operators.parsing import (
    find_invalid_lines,
    nullify_valid_lines,
    parse_itemset_lines,
)
from basketry.plans.lineage import counted, materialize, materialize_table
from basketry.plans.sizing import broadcast_if_small, create_local_df
from basketry.sources.files import Location

_BYTES_PER_SHIFT = 64
_SPLIT_KEY_COLUMNS = ["file", "split_start"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file, line`` for every line, including blank lines."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file"), col("value").alias("line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``position, line``, with positions numbered from 0 across all files."""
    return read_lines_with_location(spark, path).select("position", "line")


def read_lines_with_location(
    spark: SparkSession,
    path: str,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return ``position`` (0-based across files), ``file``, ``line_number`` (1-based per file) and ``line``.

    Spark assigns file splits by size rather than by name, but reads each one sequentially. Lines are therefore
    numbered in read order and then adjusted by a per-split offset, which avoids shuffling them. This collects one row
    per split, no more than planning the scan requires. ``materialize_fn`` materializes the intermediate rows and may
    drop any except the first and last of each split.
    """
    lines = materialize_fn(
        spark.read.text(path).select(
            col("_metadata.file_path").alias("file"),
            col("_metadata.file_block_start").alias("split_start"),
            monotonically_increasing_id().alias("arrival"),
            col("value").alias("line"),
        )
    )
    splits = (
        lines.groupBy(_SPLIT_KEY_COLUMNS)
        .agg(F.min("arrival"), F.max("arrival") - F.min("arrival") + 1)
        .collect()
    )
    offsets = []
    lines_per_file = Counter()
    total_lines = 0
    for file, start, first_id, num_lines in sorted(
        splits, key=lambda split: (unquote(split.file), split.split_start)
    ):
        offsets.append(
            (file, start, total_lines - first_id, lines_per_file[file] + 1 - first_id)
        )
        lines_per_file[file] += num_lines
        total_lines += num_lines
    offsets_df = create_local_df(
        spark,
        offsets,
        "file string, split_start bigint, overall bigint, in_file bigint",
    )
    size_bytes = sum(len(file) + _BYTES_PER_SHIFT for file, *_ in offsets)
    joined_df = lines.join(
        broadcast_if_small(offsets_df, size_bytes), _SPLIT_KEY_COLUMNS
    )
    return joined_df.selectExpr(
        "arrival + overall AS position",
        "file",
        "arrival + in_file AS line_number",
        "line",
    )


def read_invalid_lines(
    spark: SparkSession, path: str, allow_repeats: bool = False
) -> DataFrame:
    """Return the lines flagged by `find_invalid_lines`, with their locations.

    For valid lines, only the first and last row IDs in each split are materialized.
    """

    def prune_and_materialize(lines: DataFrame) -> DataFrame:
        invalid_id = when(col("line").isNotNull(), col("arrival")).alias("fault")
        bounds = array_distinct(array(F.min("arrival"), F.max("arrival"))).alias("ends")
        groups = (
            nullify_valid_lines(lines, allow_repeats)
            .groupBy(*_SPLIT_KEY_COLUMNS, invalid_id, "line")
            .agg(bounds)
        )
        return materialize_table(
            groups.select(*_SPLIT_KEY_COLUMNS, explode("ends").alias("arrival"), "line")
        )

    return find_invalid_lines(
        read_lines_with_location(spark, path, prune_and_materialize).dropna(
            subset="line"
        ),
        allow_repeats,
    )


def write_lines(lines: DataFrame, path: str, overwrite: bool = False) -> int:
    """Write a single-column DataFrame to a text directory, preserving row order, and return the line count."""
    target = Location(lines.sparkSession, path)
    return counted(
        lines, lambda output_df: target.publish(output_df.write.text, overwrite)
    )[1]


def export_itemsets(
    itemsets: DataFrame, path: str, style: str = "counted", overwrite: bool = False
) -> int:
    """Write ``items, freq`` as text, preserving item order. Sorted styles write lines in ascending byte order."""
    if style not in ITEMSET_STYLES:
        raise ValueError(
            f"style must be one of {', '.join(ITEMSET_STYLES)}, got {style!r}"
        )
    *_, is_sorted = ITEMSET_STYLES[style]
    lines = itemsets.select(
        format_itemset(col("items"), col("freq"), style).alias("line")
    )
    if is_sorted:
        # The secondary sort key lets range partitioning spread duplicate lines across partitions to avoid skew.
        lines = (
            lines.withColumn("source", spark_partition_id())
            .orderBy("line", "source")
            .select("line")
        )
    return write_lines(lines, path, overwrite)


def read_itemset_export(spark: SparkSession, path: str) -> DataFrame:
    """Read ``items, freq`` from an export in the ``counted`` style. Both are null for unparseable lines."""
    return parse_itemset_lines(read_lines(spark, path)).select("items", "freq")


def export_rules(rules: DataFrame, path: str, overwrite: bool = False) -> int:
    """Write one line per rule, e.g. ``{1,2,9} => {10}: 0.8``."""
    line = format_rule(col("antecedent"), col("consequent"), col("confidence"))
    return write_lines(rules.select(line.alias("line")), path, overwrite)


def export_recommendations(
    recommendations: DataFrame,
    path: str,
    key: str = "user_key",
    overwrite: bool = False,
) -> int:
    """Write one recommended item per line, ordered by ``key`` so that line i corresponds to user i."""
    line = coalesce(col("item").cast("string"), lit(str(NO_RECOMMENDATION)))
    sorted_df = materialize(recommendations.select(key, line.alias("line"))).orderBy(
        key
    )
    return write_lines(sorted_df.select("line"), path, overwrite)


def read_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Read exported recommendations as ``position, item``."""
    return read_numbered_lines(spark, path).select(
        "position", col("line").cast("bigint").alias("item")
    )
