"""Union the feed and message logs into one table of counts, so an aggregation replaces a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from pulsemill.functions.measures import is_like, is_view, is_signed_in, sum_columns

FEED_SERVICE = "feed"
MESSAGE_SERVICE = "messages"
COUNT_COLUMNS = ("feed_rows", "likes", "views", "message_rows", "messages_sent")


def feed_counts(feed: DataFrame) -> DataFrame:
    """Add ``service`` and the per-row ``COUNT_COLUMNS`` to feed events."""
    return _with_count_columns(
        feed, FEED_SERVICE, feed_rows=lit(True), likes=is_like(), views=is_view()
    )


def message_counts(messages: DataFrame) -> DataFrame:
    """Add ``service`` and the per-row ``COUNT_COLUMNS`` to messages."""
    return _with_count_columns(
        messages, MESSAGE_SERVICE, message_rows=lit(True), messages_sent=is_signed_in()
    )


def event_counts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Union both logs, batch or streaming, adding ``service`` and the ``COUNT_COLUMNS``."""
    return feed_counts(feed).unionByName(
        message_counts(messages), allowMissingColumns=True
    )


def user_totals(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the ``COUNT_COLUMNS`` per key and user; signed-out rows are grouped under a null id.

    Partial aggregation runs before the shuffle, so high-volume accounts do not cause skew.
    """
    return counts.groupBy(*by, "user_id").agg(*sum_columns(COUNT_COLUMNS))


def _with_count_columns(events: DataFrame, service: str, **flags: Column) -> DataFrame:
    counts = {
        name: flags.get(name, lit(False)).cast("bigint") for name in COUNT_COLUMNS
    }
    return events.withColumns({"service": lit(service), **counts})
