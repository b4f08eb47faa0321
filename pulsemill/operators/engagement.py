"""Daily engagement: active users, CTR, messages and stickiness."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    try_divide,
)

from pulsemill.functions.measures import (
    PROFILE_COLUMNS,
    action_counts,
    ctr,
    percent,
    is_signed_in,
    total,
    sum_columns,
)
from pulsemill.operators.events import event_counts, feed_counts, user_totals
from pulsemill.operators.shapes import SEGMENT_COLUMNS, explode_segments
from pulsemill.periods import ALL_DATES, Days

MONTH_DAYS = 30


def daily_feed_kpis(feed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily ``dau``, ``likes``, ``views``, ``ctr`` and ``views_per_user``.

    Any action makes a user active. Signed-out likes and views are included, as are duplicate rows.
    """
    daily = feed.groupBy("event_date", *by).agg(
        count_distinct("user_id").alias("dau"), *action_counts()
    )
    return daily.withColumns(
        {"ctr": ctr(), "views_per_user": try_divide("views", "dau")}
    )


def daily_message_kpis(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute daily ``dau`` (distinct senders), ``messages_sent`` and ``messages_per_user``."""
    daily = messages.groupBy("event_date", *by).agg(
        count_distinct("user_id").alias("dau"), count("user_id").alias("messages_sent")
    )
    return daily.withColumn("messages_per_user", try_divide("messages_sent", "dau"))


def rolling_active_users(
    user_days: DataFrame,
    by: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    window_days: int = MONTH_DAYS,
) -> DataFrame:
    """Compute exact ``dau`` and ``mau``, plus the daily totals of ``sum_cols``.

    The input has one or a few rows per key, user and day. A visit counts its user toward ``mau``
    until their next visit or until it leaves the window, whichever comes first. A user's spans
    never overlap, so they can be summed. Visits are pre-aggregated by day and span, and only that
    small table is exploded over the days it covers. Each window partition holds only one user's
    active days.

    Inactive days within a span also get a row, with ``active`` set to false.
    """
    user_window = Window.partitionBy("user_id", *by).orderBy("event_date")
    days_to_next_visit = datediff(lead("event_date").over(user_window), "event_date")
    spans = (
        user_days.withColumn("span", least(days_to_next_visit, lit(window_days)))
        .groupBy(*by, "event_date", "span")
        .agg(
            count_if(is_signed_in() & (col("span") > 0)).alias("users"),
            *sum_columns(sum_cols),
        )
    )
    day_offsets = sequence(lit(0), greatest(col("span") - 1, lit(0)))
    is_visit_day = col("days_later") == 0
    return (
        spans.withColumn("days_later", explode(day_offsets))
        .groupBy(*by, date_add("event_date", "days_later").alias("event_date"))
        .agg(
            bool_or(is_visit_day).alias("active"),
            total("users", is_visit_day).alias("dau"),
            total("users").alias("mau"),
            *(total(name, is_visit_day).alias(name) for name in sum_cols),
        )
    )


def stickiness(
    user_days: DataFrame,
    by: Sequence[str] = (),
    sum_cols: Sequence[str] = (),
    window_days: int = MONTH_DAYS,
) -> DataFrame:
    """Return the active days of ``rolling_active_users`` with DAU/MAU as a percentage."""
    daily = (
        rolling_active_users(user_days, by, sum_cols, window_days)
        .filter("active")
        .drop("active")
    )
    return daily.withColumn("stickiness", percent("dau", "mau"))


def service_stickiness(
    feed: DataFrame,
    messages: DataFrame,
    days: Days = ALL_DATES,
    window_days: int = MONTH_DAYS,
) -> DataFrame:
    """Compute daily stickiness per service. Pass full logs: the lookback starts before ``days``."""
    counts = event_counts(feed, messages).filter(
        days.extended_back(window_days - 1).covers()
    )
    user_days = user_totals(counts, ["service", "event_date"])
    return stickiness(user_days, ["service"], window_days=window_days).filter(
        days.covers()
    )


def segment_feed_kpis(feed: DataFrame, window_days: int = MONTH_DAYS) -> DataFrame:
    """Compute daily users, CTR and stickiness per segment, using each event's own attributes."""
    profile_days = user_totals(feed_counts(feed), ["event_date", *PROFILE_COLUMNS])
    # Repartition by user before the explode triples the rows, to shuffle a third of the data.
    segment_days = explode_segments(profile_days.repartition("user_id"))
    return stickiness(
        segment_days, SEGMENT_COLUMNS, ["likes", "views"], window_days
    ).select(
        "event_date",
        *SEGMENT_COLUMNS,
        "dau",
        "mau",
        "likes",
        "views",
        ctr().alias("ctr"),
        "stickiness",
    )
