"""Metrics per 15-minute bucket, with gap detection and revisions from late-arriving data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    inline,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from pulsemill.functions.measures import (
    PROFILE_COLUMNS,
    ctr,
    is_signed_in,
    total,
    sum_columns,
)
from pulsemill.functions.times import (
    bucket_start,
    timestamp_literal,
    seconds,
    time_of_day,
)
from pulsemill.operators.events import (
    COUNT_COLUMNS,
    FEED_SERVICE,
    MESSAGE_SERVICE,
    event_counts,
    user_totals,
)
from pulsemill.operators.shapes import (
    SEGMENT_COLUMNS,
    unpivot_metrics,
    explode_segments,
    create_literal_df,
)
from pulsemill.periods import BucketRange

METRICS = ("feed_users", "likes", "views", "ctr", "message_users", "messages_sent")
USER_COUNTS = {"feed_users": "feed_rows", "message_users": "message_rows"}
BOTH_SERVICES = "both"
SEGMENT_EVENTS_PER_TASK = 500_000


def assign_time_buckets(rows: DataFrame, buckets: BucketRange) -> DataFrame:
    """Filter rows to the bucket range and add each row's bucket start as ``ts``."""
    return rows.filter(buckets.covers()).withColumn("ts", bucket_start(buckets.width))


def aggregate_user_metrics(per_user: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``METRICS`` and ``COUNT_COLUMNS`` per key from one row per key and user."""
    user_counts = [
        count_if(is_signed_in() & (col(count_column) > 0)).alias(name)
        for name, count_column in USER_COUNTS.items()
    ]
    return (
        per_user.groupBy(*by)
        .agg(*user_counts, *sum_columns(COUNT_COLUMNS))
        .withColumn("ctr", ctr())
    )


def aggregate_metrics(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``METRICS`` and ``COUNT_COLUMNS`` per key. User counts are exact, even on streams."""
    return aggregate_user_metrics(user_totals(counts, by), by)


def in_both_logs() -> Column:
    """Return whether a bucket has rows from both logs."""
    return (col("feed_rows") > 0) & (col("message_rows") > 0)


def intraday_metrics(
    feed: DataFrame,
    messages: DataFrame,
    buckets: BucketRange,
    by: Sequence[str] = (),
    fill_gaps: bool = False,
) -> DataFrame:
    """Compute the ``METRICS``, ``date`` and ``hm`` for each bucket with rows in both logs.

    That filter hides an outage of either log. Set ``fill_gaps`` to return every bucket instead,
    with zeros where a log has no rows.
    """
    metrics = aggregate_metrics(
        assign_time_buckets(event_counts(feed, messages), buckets), [*by, "ts"]
    )
    metrics = (
        fill_missing_buckets(metrics, buckets, by)
        if fill_gaps
        else metrics.filter(in_both_logs())
    )
    labels = col("ts").cast("date").alias("date"), time_of_day(col("ts")).alias("hm")
    return metrics.select(*by, "ts", *labels, *METRICS)


def intraday_series(
    feed: DataFrame, messages: DataFrame, buckets: BucketRange
) -> DataFrame:
    """Unpivot ``intraday_metrics`` to the detector input schema: ``metric``, ``ts``, ``value``."""
    series = unpivot_metrics(intraday_metrics(feed, messages, buckets), ["ts"], METRICS)
    return series.select("metric", "ts", "value")


def segment_grid(counts: DataFrame, buckets: BucketRange) -> DataFrame:
    """Compute the ``METRICS`` per bucket for each segment seen in the period, zero-filling gaps.

    Events are counted first, so that higher volume adds partitions instead of enlarging them.
    """
    events = assign_time_buckets(counts, buckets)
    parallelism = counts.sparkSession.sparkContext.defaultParallelism
    # Repartition by user and bucket before the explode triples the rows, to shuffle a third of the
    # data. Spark would size partitions by that shuffle, which underestimates the memory they need.
    num_partitions = max(
        parallelism, math.ceil(events.count() / SEGMENT_EVENTS_PER_TASK)
    )
    profiles = user_totals(events, ["ts", *PROFILE_COLUMNS]).repartition(
        num_partitions, "user_id", "ts"
    )
    metrics = aggregate_metrics(explode_segments(profiles), [*SEGMENT_COLUMNS, "ts"])
    return fill_missing_buckets(metrics, buckets, SEGMENT_COLUMNS).select(
        *SEGMENT_COLUMNS, "ts", *METRICS
    )


def fill_missing_buckets(
    metrics: DataFrame, buckets: BucketRange, by: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-count row for every bucket of the period that is missing from a series.

    Each row generates the missing buckets after it, and the first row of a series also generates
    those before it, which avoids a second pass to list the series. If ``by`` is empty, the full
    grid is returned even for empty input.
    """
    if buckets.start is None:
        raise ValueError("A full grid needs a period with a start")
    count_columns = [*USER_COUNTS, *COUNT_COLUMNS]
    start = timestamp_literal(buckets.start)
    step = lit(buckets.width)
    if not by:
        bucket_ids = metrics.sparkSession.range(
            (buckets.end - buckets.start) // buckets.width
        )
        grid = bucket_ids.select((start + col("id") * step).alias("ts"))
        return grid.join(metrics, "ts", "left").fillna(0, count_columns)
    series_window = Window.partitionBy(*by).orderBy("ts")
    fill_start = when(row_number().over(series_window) == 1, start).otherwise(col("ts"))
    fill_end = (
        coalesce(lead("ts").over(series_window), timestamp_literal(buckets.end)) - step
    )
    exploded = metrics.withColumns({"first": fill_start, "last": fill_end}).withColumn(
        "slot", explode(sequence("first", "last", step))
    )
    is_observed = col("slot") == col("ts")
    counts = [
        when(is_observed, col(name)).otherwise(0).alias(name) for name in count_columns
    ]
    return exploded.select(*by, col("slot").alias("ts"), *counts).withColumn(
        "ctr", ctr()
    )


def silent_periods(
    feed: DataFrame, messages: DataFrame, buckets: BucketRange
) -> DataFrame:
    """Find the maximal runs of empty buckets, for each log and for ``both`` logs at once.

    Leading and trailing gaps are included, so an empty log yields one gap over the whole period.
    """
    if buckets.start is None:
        raise ValueError("Silence can only be found in a period with a start")
    observed = (
        assign_time_buckets(event_counts(feed, messages), buckets)
        .select("service", "ts")
        .distinct()
    )
    observed = observed.withColumn(
        "service", explode(array("service", lit(BOTH_SERVICES)))
    )
    sentinel_rows = [
        (name, str(buckets.end))
        for name in (FEED_SERVICE, MESSAGE_SERVICE, BOTH_SERVICES)
    ]
    sentinels = create_literal_df(
        feed.sparkSession, sentinel_rows, "service STRING, ts TIMESTAMP_NTZ"
    )
    previous_ts = lag("ts").over(Window.partitionBy("service").orderBy("ts"))
    gaps = observed.unionByName(sentinels).select(
        "service",
        coalesce(previous_ts + buckets.width, timestamp_literal(buckets.start)).alias(
            "start_ts"
        ),
        col("ts").alias("end_ts"),
    )
    num_buckets = (col("end_ts") - col("start_ts")).cast("bigint") / seconds(
        buckets.width
    )
    return gaps.withColumn("buckets", num_buckets.cast("bigint")).filter(
        col("buckets") > 0
    )


def find_late_revisions(
    feed: DataFrame, messages: DataFrame, buckets: BucketRange
) -> DataFrame:
    """Find metrics whose ``first_value``, as of the bucket's end, differs from ``final_value``."""
    is_on_time = col("arrived_at") < col("ts") + buckets.width
    snapshots = [
        struct(
            lit(is_final).alias("final"),
            *(total(name, condition).alias(name) for name in COUNT_COLUMNS),
        )
        for is_final, condition in ((True, None), (False, col("on_time")))
    ]
    per_user = (
        assign_time_buckets(event_counts(feed, messages), buckets)
        .withColumn("on_time", is_on_time)
        .groupBy("ts", "user_id")
        .agg(array(*snapshots).alias("readings"))
        .select("ts", "user_id", inline("readings"))
    )
    metrics = aggregate_user_metrics(per_user, ["ts", "final"]).withColumn(
        "listed", in_both_logs()
    )
    is_final, value = col("final"), col("value")
    return (
        unpivot_metrics(metrics, ["ts", "final", "listed"], METRICS)
        .groupBy("metric", "ts")
        .agg(
            bool_or("listed").alias("listed"),
            F.max(when(~is_final, value)).alias("first_value"),
            F.max(when(is_final, value)).alias("final_value"),
        )
        .filter(col("listed") & ~col("first_value").eqNullSafe(col("final_value")))
        .drop("listed")
    )
