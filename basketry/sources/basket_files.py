"""Readers for basket and user files, which have one line of space-separated items per basket or user."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col

from basketry.functions.lines import tokens
from basketry.operators.parsing import (
    raise_on_invalid_rows,
    find_invalid_lines,
    parse_lines,
    parse_users,
    find_spacing_errors,
)
from basketry.plans.lineage import with_column_no_pushdown
from basketry.sources.tables import write_table
from basketry.sources.text import (
    read_invalid_lines,
    read_lines,
    read_lines_with_location,
)


def read_baskets(
    spark: SparkSession,
    path: str,
    *,
    as_strings: bool = False,
    strict: bool = False,
    quarantine: str | None = None
) -> DataFrame:
    """Return ``items`` for every well-formed line, preserving item order and duplicates.

    If ``strict``, a malformed line raises an error. Otherwise it is dropped and, if ``quarantine`` is given, written
    to that directory with its location and reason. With ``as_strings``, tokens remain strings and a line is malformed
    only if it has an empty token, caused by a blank line or consecutive spaces.
    """
    if as_strings:
        if strict or quarantine:
            _handle_malformed(
                find_spacing_errors(read_lines_with_location(spark, path)),
                "basket line",
                strict,
                quarantine,
            )
        return read_tokens(spark, path).filter(~array_contains("items", ""))
    if strict or quarantine:
        _handle_malformed(
            read_invalid_lines(spark, path, allow_repeats=True),
            "basket line",
            strict,
            quarantine,
        )
    return parse_lines(read_lines(spark, path)).select("items").dropna()


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Return ``items`` for every line as unvalidated string tokens, for inspecting a raw file."""
    return with_column_no_pushdown(
        read_lines(spark, path), "items", tokens(col("line"))
    ).select("items")


def read_users(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = False,
    quarantine: str | None = None
) -> DataFrame:
    """Return ``position, items, well_formed`` for every line. The position is the user's only identifier.

    Malformed lines are handled as in `read_baskets`, except that they keep their position as users with no items.
    """
    lines = read_lines_with_location(spark, path)
    _handle_malformed(
        find_invalid_lines(lines, allow_repeats=True), "user line", strict, quarantine
    )
    return parse_users(lines.select("position", "line"))


def _handle_malformed(
    invalid_lines: DataFrame, record_type: str, strict: bool, quarantine: str | None
) -> None:
    if strict:
        raise_on_invalid_rows(invalid_lines, record_type)
    if quarantine:
        write_table(invalid_lines, quarantine)
