"""Time expressions for ``TIMESTAMP_NTZ`` columns, all independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    hour,
    lit,
    minute,
    timestamp_seconds,
    window,
)

EPOCH = datetime(1970, 1, 1)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day(value: date) -> Column:
    """Return a date literal."""
    return lit(value.isoformat()).cast("date")


def seconds(duration: timedelta) -> int:
    """Convert a duration to whole seconds."""
    return duration // timedelta(seconds=1)


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole seconds since 1970-01-01 in the log's local time."""
    return (timestamp - timestamp_literal(EPOCH)).cast("bigint")


def from_epoch_seconds(column: str) -> Column:
    """Convert epoch seconds to ``TIMESTAMP_NTZ``; the inverse of ``epoch_seconds``."""
    return timestamp_literal(EPOCH) + col(column) * lit(timedelta(seconds=1))


def to_zoned_timestamp(timestamp: Column) -> Column:
    """Convert to the zoned timestamp that watermarks require, ignoring the session time zone."""
    return timestamp_seconds(epoch_seconds(timestamp))


def bucket_start(width: timedelta = QUARTER_HOUR) -> Column:
    """Return the start of the tumbling window that contains ``event_time``."""
    return window("event_time", f"{seconds(width)} seconds")["start"]


def time_of_day(timestamp: Column) -> Column:
    """Format a timestamp as 24-hour ``HH:mm``."""
    return format_string("%02d:%02d", hour(timestamp), minute(timestamp))


def minute_label(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm``."""
    return concat_ws(" ", timestamp.cast("date").cast("string"), time_of_day(timestamp))
