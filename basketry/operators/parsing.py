"""Parse text lines into baskets, users and itemsets. Every input must have a ``line`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    get,
    lit,
    size,
    transform,
    when,
)

from basketry.functions import lines as text
from basketry.functions.sets import to_sorted_set
from basketry.plans.lineage import with_column_no_pushdown

_MAX_ERROR_EXCERPT_CHARS = 200


class BadInputError(ValueError):
    """Raised in strict mode for an invalid row that would otherwise be skipped."""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``items``: the parsed values in input order, including duplicates, or null if the line is malformed."""
    parsed = with_column_no_pushdown(lines, "items", text.parse_items(col("line")))
    return parsed.withColumn("items", when(text.all_parsed(col("items")), col("items")))


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with parsed ``items``, dropping lines that are malformed or contain duplicate items."""
    return parse_lines(lines).filter(is_valid_basket(col("items"))).drop("line")


def parse_users(lines: DataFrame) -> DataFrame:
    """Parse each line as a user with a set of ``items``, which is empty if the line is not ``well_formed``."""
    items = col("items")
    user_items = coalesce(to_sorted_set(items), array().cast("array<bigint>"))
    return (
        parse_lines(lines)
        .withColumns({"well_formed": items.isNotNull(), "items": user_items})
        .drop("line")
    )


def parse_itemset_lines(lines: DataFrame) -> DataFrame:
    """Add ``items`` and ``freq`` parsed from lines such as ``2 9 10: 4``. Both are null for a malformed line."""
    last_index = size("_numbers") - 1
    fields = {
        "items": when(
            last_index > 0, to_sorted_set(F.slice("_numbers", 1, last_index))
        ),
        "freq": get("_numbers", last_index),
    }
    return (
        with_column_no_pushdown(lines, "_numbers", text.parse_itemset_line(col("line")))
        .withColumns(fields)
        .drop("_numbers")
    )


def is_valid_basket(items: Column) -> Column:
    """Check that ``items`` is non-null and has no duplicates."""
    return coalesce(array_size(array_distinct(items)) == array_size(items), lit(False))


def nullify_valid_lines(lines: DataFrame, allow_repeats: bool = False) -> DataFrame:
    """Keep all rows, setting ``line`` to null unless `find_invalid_lines` would report it."""
    return (
        parse_lines(lines)
        .withColumn("line", when(_is_invalid_line(allow_repeats), col("line")))
        .drop("items")
    )


def find_invalid_lines(lines: DataFrame, allow_repeats: bool = False) -> DataFrame:
    """Return the invalid lines with the first applicable ``reason`` and the ``token_index`` of the error.

    The reasons are ``blank``, ``bad_token``, ``overflow`` and ``repeated_item``. Only lines that fail the fast
    parse are validated token by token.
    """
    items, tokens = col("items"), col("tokens")
    invalid_lines = parse_lines(lines).filter(_is_invalid_line(allow_repeats))
    error_indexes = {
        "bad_token": array_position(transform(tokens, text.is_integer), False) - 1,
        "overflow": array_position(
            transform(tokens, lambda token: token.try_cast("int").isNull()), True
        )
        - 1,
        "repeated_item": text.first_duplicate_index(items),
    }
    is_blank = tokens == array(lit(""))
    reason = when(is_blank, "blank")
    token_index = when(is_blank, lit(None))
    for name in error_indexes:
        reason = reason.when(col(name) >= 0, name)
        token_index = token_index.when(col(name) >= 0, col(name))
    return (
        invalid_lines.withColumn("tokens", text.tokens(col("line")))
        .withColumns(error_indexes)
        .select(
            *lines.columns,
            reason.alias("reason"),
            token_index.cast("int").alias("token_index"),
        )
    )


def find_spacing_errors(lines: DataFrame) -> DataFrame:
    """Like `find_invalid_lines` for string tokens: report only ``blank`` lines and empty tokens (``bad_token``)."""
    tokens = text.tokens(col("line"))
    is_blank = size(tokens) == 1
    reason = when(is_blank, "blank").otherwise("bad_token")
    token_index = when(~is_blank, array_position(tokens, "") - 1)
    return lines.filter(array_contains(tokens, "")).withColumns(
        {"reason": reason, "token_index": token_index.cast("int")}
    )


def raise_on_invalid_rows(invalid_rows: DataFrame, record_type: str) -> None:
    """Enforce strict mode: raise `BadInputError` with a sample row if there are any invalid rows."""
    for row in invalid_rows.take(1):
        details = ", ".join(
            f"{name}={value!r:.{_MAX_ERROR_EXCERPT_CHARS}}"
            for name, value in row.asDict().items()
        )
        raise BadInputError(f"Invalid {record_type}: {details}")


def validate_baskets(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the basket lines that are invalid for mining or, if ``strict``, raise on the first one."""
    invalid_lines = find_invalid_lines(lines)
    if strict:
        raise_on_invalid_rows(invalid_lines, "basket")
    return invalid_lines


def _is_invalid_line(allow_repeats: bool) -> Column:
    return col("items").isNull() if allow_repeats else ~is_valid_basket(col("items"))
