"""Sessionization, for measuring session length and use of both services within a session."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, lit

from pulsemill.functions.measures import is_signed_in, sum_columns
from pulsemill.functions.times import bucket_start, seconds
from pulsemill.operators.events import event_counts

SESSION_TIMEOUT = timedelta(minutes=30)
SESSION_SCHEMA = """
    user_id BIGINT, session_no BIGINT, start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ,
    feed_rows BIGINT, views BIGINT, likes BIGINT, messages_sent BIGINT"""
_COUNT_COLUMNS = ("feed_rows", "views", "likes", "messages_sent")


def sessionize_events(
    feed: DataFrame, messages: DataFrame, session_timeout: timedelta = SESSION_TIMEOUT
) -> DataFrame:
    """Split each user's events into sessions, numbered from 1, at gaps over ``session_timeout``.

    A time bucket as long as the timeout cannot contain a session boundary. Events are therefore
    pre-aggregated per user and bucket, so the window function sees only one row per bucket even for
    the busiest account.
    """
    if seconds(session_timeout) < 1:
        raise ValueError("The longest pause within a session must be at least a second")
    event_time = col("event_time")
    time_buckets = (
        event_counts(feed, messages)
        .filter(is_signed_in())
        .withColumn("slot", bucket_start(session_timeout))
        .groupBy("user_id", "slot")
        .agg(
            F.min(event_time).alias("first"),
            F.max(event_time).alias("last"),
            *sum_columns(_COUNT_COLUMNS)
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = col("first") - lag("last").over(user_window)
    return (
        time_buckets.withColumn("resumes", gap > lit(session_timeout))
        .withColumn("session_no", 1 + count_if("resumes").over(user_window))
        .groupBy("user_id", "session_no")
        .agg(
            F.min("first").alias("start_ts"),
            F.max("last").alias("end_ts"),
            *sum_columns(_COUNT_COLUMNS)
        )
    )
