"""Column expressions for parsing text input.

An item line is well formed if, after trimming characters up to U+0020, it consists of one or more signed 32-bit
integers separated by single spaces. An itemset line also has a count, e.g. ``2 9 10: 4``.

The patterns repeat only character classes or possessive groups, which the regex engine matches iteratively. An
ordinary repeated group is matched recursively and would overflow the stack on lines with thousands of items.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    lit,
    regexp_extract,
    replace,
    split,
    zip_with,
)

_TRIMMED_TEXT_PATTERN = r"(?s)[^\x00-\x20](?:.*[^\x00-\x20])?"
_NUMERIC_LINE_PATTERN = r"\A[\x00-\x20]*+([0-9+ -]*[0-9])[\x00-\x20]*+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_ITEMSET_LINE_PATTERN = (
    r"\A[\x00-\x20]*+(-?[0-9]{1,18}+(?: -?[0-9]{1,18}+)*+: [0-9]{1,18})[\x00-\x20]*+\z"
)
_SENTINEL_ITEM = 1 << 40


def trim_line(line: Column) -> Column:
    """Strip leading and trailing spaces and control characters. Null is treated as an empty string."""
    return regexp_extract(coalesce(line, lit("")), _TRIMMED_TEXT_PATTERN, 0)


def tokens(line: Column) -> Column:
    """Split the trimmed line on spaces. Consecutive spaces and blank lines produce empty tokens."""
    return split(trim_line(line), " ")


def is_integer(token: Column) -> Column:
    """Check whether a token consists of ASCII digits with an optional sign, regardless of magnitude."""
    return token.rlike(_INTEGER_PATTERN)


def parse_items(line: Column) -> Column:
    """Parse a line into an item array, preserving order. It contains a null if and only if the line is malformed."""
    body = regexp_extract(coalesce(line, lit("")), _NUMERIC_LINE_PATTERN, 1)
    return split(body, " ").try_cast("array<int>").cast("array<bigint>")


def all_parsed(values: Column) -> Column:
    """Check that an array returned by `parse_items` contains no nulls.

    Searching for an absent value returns null only when the array has a null. Unlike ``forall``, this supports codegen.
    """
    return array_contains(values, _SENTINEL_ITEM).isNotNull()


def first_duplicate_index(values: Column) -> Column:
    """Return the 0-based index of the first element that duplicates an earlier one, or -1. Runs in linear time."""
    matches = zip_with(
        values,
        array_distinct(values),
        lambda value, first_seen: value.eqNullSafe(first_seen),
    )
    return array_position(matches, False) - 1


def parse_itemset_line(line: Column) -> Column:
    """Parse an itemset line into an array of its items followed by its count, or ``[null]`` if it is malformed."""
    body = regexp_extract(coalesce(line, lit("")), _ITEMSET_LINE_PATTERN, 1)
    return split(replace(body, lit(":")), " ").try_cast("array<bigint>")
