"""Column expressions for formatting text output."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    format_string,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    trim,
    when,
)

# Line formats of an itemset export: the item separator, the template, and whether the lines are sorted.
ITEMSET_STYLES = {
    "counted": (" ", "%s: %s", True),
    "bare": (" ", "%s", True),
    "braces": (",", "{%s}: %s", False),
}
# Line format of a rule export: antecedent, consequent, confidence.
RULE_TEMPLATE = "{%s} => {%s}: %s"
# Placeholder written to the recommendation file for users with no matching rule.
NO_RECOMMENDATION = 0


def format_items(items: Column | str, separator: str = " ") -> Column:
    """Join the items with the separator, preserving their order."""
    column = col(items) if isinstance(items, str) else items
    return array_join(column.cast("array<string>"), separator)


def format_itemset(items: Column, freq: Column, style: str) -> Column:
    """Format an itemset using one of the `ITEMSET_STYLES`."""
    separator, template, _ = ITEMSET_STYLES[style]
    return format_string(template, format_items(items, separator), freq)


def format_rule(antecedent: Column, consequent: Column, confidence: Column) -> Column:
    """Format a rule, e.g. ``{1,2,9} => {10}: 0.8``."""
    return format_string(
        RULE_TEMPLATE,
        format_items(antecedent, ","),
        consequent,
        format_shortest_decimal(confidence),
    )


def format_shortest_decimal(value: Column) -> Column:
    """Format a non-negative double as its shortest round-trip string, in scientific notation (``5.0E-4``) below 0.001.

    Before Java 19, casting to string adds an extra digit to some small powers of two.
    """
    default_str = F.abs(value).cast("string")
    scientific_str = regexp_replace(
        format_string("%.15E", value), r"(\.[0-9]+?)0*E-0*", "$1E-"
    )
    use_scientific = (length(scientific_str) < length(default_str)) & (
        scientific_str.try_cast("double") == value
    )
    return when((value < 0.001) & use_scientific, scientific_str).otherwise(default_str)


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return nullif(lower(trim(label)), lit(""))
