"""Column expressions for item arrays. Items are integers or strings."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    exists,
    expr,
    lit,
    sort_array,
)
from pyspark.sql.types import DataType

Item = int | str


def to_sorted_set(items: Column | str) -> Column:
    """Canonicalize an array by deduplicating it and sorting in ascending order."""
    return sort_array(array_distinct(items))


def has_null(items: Column | str) -> Column:
    """Check whether an array contains a null element."""
    return exists(items, lambda item: item.isNull())


def is_null_or_empty(items: Column | str) -> Column:
    """Check whether an array is null or empty."""
    return coalesce(array_size(items), lit(0)) == 0


def item_type(df: DataFrame, column: str = "items") -> DataType:
    """Return the element type of an array column."""
    return df.schema[column].dataType.elementType


def array_literal(values: Sequence[Item], element_type: DataType) -> Column:
    """Build an array literal with the given element type."""
    return expr(_sql_array(values, element_type))


def item_bitmask(column: str, values: Sequence[Item], element_type: DataType) -> Column:
    """Encode an array column as a non-null bitmask. Its elements must be in ``values`` (at most 64, one bit each)."""
    bit = f"shiftleft(1L, array_position({_sql_array(values, element_type)}, element) - 1)"
    return expr(
        f"coalesce(aggregate(`{column}`, 0L, (bits, element) -> bits | {bit}), 0L)"
    )


def contains_any(items: str, targets: str) -> Column:
    """Check whether two null-free arrays overlap. A few linear scans are cheaper than hashing in ``arrays_overlap``."""
    checks = [
        f"array_contains({items}, get({targets}, {index})) IS TRUE"
        for index in range(4)
    ]
    return expr(
        f"if(size({targets}) <= {len(checks)}, {' OR '.join(checks)}, arrays_overlap({items}, {targets}))"
    )


def is_in(column: str, values: Sequence[Item]) -> Column:
    """Check whether a column's value is in ``values``."""
    return expr(_sql_in_predicate(f"`{column}`", values))


def filter_elements_in(column: str, values: Sequence[Item]) -> Column:
    """Filter an array column to the elements in ``values``, using one hash lookup per element."""
    return expr(
        f"filter(`{column}`, element -> {_sql_in_predicate('element', values)})"
    )


def _sql_array(values: Sequence[Item], element_type: DataType) -> str:
    """Render an array as a single JSON literal to avoid adding one query plan node per value."""
    return f"from_json({_sql_list([json.dumps(list(values))])}, 'array<{element_type.simpleString()}>')"


def _sql_in_predicate(operand: str, values: Sequence[Item]) -> str:
    return f"{operand} IN ({_sql_list(values)})" if values else "false"


def _sql_list(values: Sequence[Item]) -> str:
    """Render values as SQL literals to avoid one JVM call per ``lit``. Strings are hex-encoded to avoid escaping."""
    return ", ".join(
        (
            f"CAST(X'{value.encode().hex()}' AS STRING)"
            if isinstance(value, str)
            else f"{value:d}"
        )
        for value in values
    )
