"""User lifetime aggregates: first and last active dates, activity totals and cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    first,
    flatten,
    lead,
    sequence,
    size,
    when,
)

from pulsemill.functions.measures import is_signed_in, sum_columns
from pulsemill.functions.times import day
from pulsemill.operators.events import event_counts, user_totals
from pulsemill.periods import Days

LIFETIMES_SCHEMA = """
    user_id BIGINT, first_feed_date DATE, last_feed_date DATE, first_sent_date DATE,
    last_sent_date DATE, dates ARRAY<DATE>, views BIGINT, likes BIGINT, messages_sent BIGINT"""
_SUM_COLUMNS = ("views", "likes", "messages_sent")
# Date column -> (aggregate function, count column that must be positive for a day to qualify).
_DATE_BOUND_AGGREGATES = {
    "first_feed_date": (F.min, "feed_rows"),
    "last_feed_date": (F.max, "feed_rows"),
    "first_sent_date": (F.min, "message_rows"),
    "last_sent_date": (F.max, "message_rows"),
}


def compute_user_lifetimes(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return a ``LIFETIMES_SCHEMA`` row per user in either log; ``dates`` holds distinct days."""
    user_days = user_totals(
        event_counts(feed, messages).filter(is_signed_in()), ["event_date"]
    )
    date_bounds = [
        agg_func(when(col(count_column) > 0, col("event_date"))).alias(name)
        for name, (agg_func, count_column) in _DATE_BOUND_AGGREGATES.items()
    ]
    dates = collect_list("event_date").alias("dates")
    return user_days.groupBy("user_id").agg(
        *date_bounds, dates, *sum_columns(_SUM_COLUMNS)
    )


def merge_lifetimes(parts: DataFrame) -> DataFrame:
    """Merge partial lifetime aggregates into one row per user, deduplicating ``dates``."""
    date_bounds = [
        agg_func(name).alias(name)
        for name, (agg_func, _) in _DATE_BOUND_AGGREGATES.items()
    ]
    dates = array_distinct(flatten(collect_list("dates"))).alias("dates")
    return parts.groupBy("user_id").agg(*date_bounds, dates, *sum_columns(_SUM_COLUMNS))


def enrich_lifetimes(lifetimes: DataFrame) -> DataFrame:
    """Add each user's ``audience`` and replace ``dates`` with the number of ``active_days``."""
    audience = (
        when(col("first_sent_date").isNull(), "feed_only")
        .when(col("first_feed_date").isNull(), "messages_only")
        .otherwise("both")
    )
    active_days = size("dates").cast("bigint").alias("active_days")
    return lifetimes.select(
        "user_id",
        audience.alias("audience"),
        *_DATE_BOUND_AGGREGATES,
        active_days,
        *_SUM_COLUMNS,
    )


def cohort_retention(feed: DataFrame, messages: DataFrame, days: Days) -> DataFrame:
    """Compute daily retention per service and ``cohort_date``, the first active day in ``days``.

    ``active_users`` were active on the day, ``remaining_users`` on that day or later, and
    ``retention`` is ``active_users / cohort_size``. Every day through the end of the period gets a
    row, even if no user returned.
    """
    if days.last is None:
        raise ValueError("Cohorts need a last day to be followed to")
    cohort_keys = ["service", "cohort_date"]
    date = col("event_date")
    user_window = Window.partitionBy("service", "user_id")
    events = event_counts(feed, messages).filter(days.covers() & is_signed_in())
    user_days = (
        events.select("service", "user_id", date)
        .distinct()
        .withColumns(
            {
                "cohort_date": F.min(date).over(user_window),
                "last": date == F.max(date).over(user_window),
            }
        )
    )
    daily_counts = user_days.groupBy(*cohort_keys, date).agg(
        count("*").alias("active"), count_if("last").alias("leaving")
    )
    # Fill date gaps: each active day also generates the inactive days that follow it.
    cohort_window = Window.partitionBy(*cohort_keys).orderBy(date)
    forward_window = cohort_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    spans = daily_counts.withColumns(
        {
            "cohort_size": first("active").over(cohort_window),
            "remaining": F.sum("leaving").over(forward_window),
            "until": coalesce(
                date_sub(lead(date).over(cohort_window), 1), day(days.last)
            ),
        }
    )
    is_gap_day = col("day") > date
    active = when(is_gap_day, 0).otherwise(col("active"))
    remaining = col("remaining") - when(is_gap_day, col("leaving")).otherwise(0)
    return spans.withColumn("day", explode(sequence(date, "until"))).select(
        *cohort_keys,
        col("day").alias("event_date"),
        datediff("day", "cohort_date").alias("day_offset"),
        "cohort_size",
        active.alias("active_users"),
        remaining.alias("remaining_users"),
        (active / col("cohort_size")).alias("retention"),
    )
