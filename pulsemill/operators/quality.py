"""Data quality checks on the raw logs, to run before relying on their metrics."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, row_number

from pulsemill.functions.measures import (
    is_like,
    is_view,
    is_signed_in,
    total,
    sum_columns,
)
from pulsemill.functions.times import HOUR
from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE, event_counts

ROWS_PER_TASK = 500_000
# Number of hash buckets used to detect skew. All duplicates of an event hash to the same bucket.
_NUM_HASH_BUCKETS = 1024


def summarize_logs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return row and user counts, event time range and latest arrival per service and day."""
    return (
        event_counts(feed, messages)
        .groupBy("service", "event_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("user_id").alias("users"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
            F.max("arrived_at").alias("last_arrival"),
        )
    )


def compute_quality_metrics(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Count the rows with each type of defect per service and day.

    ``bad_content`` is an unknown action or a missing recipient. ``repeated`` rows duplicate an
    earlier row in every column except arrival time. ``late`` rows took over an hour to arrive, and
    ``ahead`` rows have an event time after their arrival time.
    """
    return _count_defects(feed, FEED_SERVICE, ~(is_like() | is_view())).unionByName(
        _count_defects(messages, MESSAGE_SERVICE, col("receiver_id").isNull())
    )


def _count_defects(
    log_df: DataFrame, service: str, has_bad_content: Column
) -> DataFrame:
    events = _with_duplicate_counts(log_df)
    has_null_attribute = (
        col("age").isNull() | col("gender").isNull() | col("os").isNull()
    )
    return events.groupBy(lit(service).alias("service"), "event_date").agg(
        total("copies").alias("row_count"),
        total("copies", ~is_signed_in()).alias("no_user"),
        total("copies", has_bad_content).alias("bad_content"),
        total("copies", has_null_attribute).alias("no_attribute"),
        *sum_columns(["repeated", "late", "ahead"]),
    )


def _with_duplicate_counts(log_df: DataFrame) -> DataFrame:
    """Return events weighted by ``copies``, with ``repeated``, ``late`` and ``ahead`` counts.

    Nearly all events are unique, so grouping them would hold a whole file split in memory without
    reducing the data. They are sorted in partitions of bounded size instead. Only skewed buckets,
    whose duplicates would all land in one task, are pre-aggregated before the shuffle.
    """
    dedup_columns = log_df.drop("arrived_at").columns
    event_time = col("event_time")
    arrived_at = col("arrived_at")
    timing_flags = {
        "late": arrived_at > event_time + HOUR,
        "ahead": event_time > arrived_at,
    }
    events = log_df.select(
        *dedup_columns,
        *(flag.cast("int").alias(name) for name, flag in timing_flags.items()),
    )
    num_partitions, is_skewed = _plan_tasks_and_detect_skew(log_df)
    is_duplicate = (
        row_number().over(Window.partitionBy(dedup_columns).orderBy("late")) > 1
    )
    unskewed_df = (
        events.filter(~is_skewed)
        .repartition(num_partitions, *dedup_columns)
        .withColumns({"copies": lit(1), "repeated": is_duplicate.cast("int")})
    )
    skewed_df = (
        events.filter(is_skewed)
        .groupBy(dedup_columns)
        .agg(count("*").alias("copies"), *sum_columns(timing_flags))
    )
    return unskewed_df.unionByName(skewed_df.withColumn("repeated", col("copies") - 1))


def _plan_tasks_and_detect_skew(log_df: DataFrame) -> tuple[int, Column]:
    """Return the partition count for a log and a predicate for rows in skewed hash buckets.

    A bucket is skewed if it exceeds the mean bucket size by more than ``ROWS_PER_TASK``.
    """
    bucket = pmod(F.hash("event_time", "user_id"), _NUM_HASH_BUCKETS)
    bucket_sizes = dict(log_df.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    min_partitions = log_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    skewed_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > row_count / _NUM_HASH_BUCKETS + ROWS_PER_TASK
    ]
    return max(int(min_partitions), math.ceil(row_count / ROWS_PER_TASK)), bucket.isin(
        skewed_buckets
    )
