"""Column expressions for ``timestamp_ntz`` values. All are independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, trunc


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of the given day."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def interval(length: timedelta) -> Column:
    """Convert a ``timedelta`` to an interval literal."""
    return expr(f"INTERVAL '{length.total_seconds():.6f}' SECOND")


def truncate_to_day(timestamp: Column) -> Column:
    """Truncate a timestamp to its date."""
    return timestamp.cast("date")


def truncate_to_week(timestamp: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return trunc(truncate_to_day(timestamp), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the exact seconds since the Unix epoch, including fractional seconds."""
    return (timestamp - start_of_day(date(1970, 1, 1))).cast("decimal(18,6)")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return floor(floor(epoch_seconds(timestamp)).cast("bigint") / bucket_seconds)
