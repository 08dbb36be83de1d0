"""Support and confidence thresholds."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import ceil, greatest, lit

# Default thresholds for jobs.
DEFAULT_MIN_SUPPORT = 0.092
DEFAULT_MIN_CONFIDENCE = 0.8


def validate_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` if the value is NaN or outside [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie in [0, 1], got {value}")


def validate_positive(name: str, value: int | None) -> None:
    """Raise ``ValueError`` if the value is less than 1. ``None`` means unset and is allowed."""
    if value is not None and value < 1:
        raise ValueError(f"{name} must be positive, got {value}")


def min_support_count(total: int, min_support: float, min_count: int = 1) -> int:
    """Return the minimum number of baskets, out of ``total``, that must contain a pattern for it to be frequent.

    This uses floating-point multiplication, so a support of 0.07 over 100 baskets requires 8 rather than 7.
    """
    return max(min_count, math.ceil(float(min_support) * total))


def min_support_count_column(
    total: Column, min_support: float, min_count: int = 1
) -> Column:
    """Compute `min_support_count` as a column expression."""
    return greatest(ceil(total * float(min_support)), lit(min_count))
