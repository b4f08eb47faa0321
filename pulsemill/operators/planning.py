"""Power analysis: estimate the required experiment duration from variance in untreated history."""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from pulsemill.functions.measures import action_counts, ctr, percent, sum_columns
from pulsemill.functions.times import day
from pulsemill.operators.shapes import unpivot_metrics
from pulsemill.operators.significance import weighted_moments
from pulsemill.operators.units import enrolled
from pulsemill.periods import Days

# Sum of the z-scores for a two-sided 5% significance level and 80% power.
MDE_Z_MULTIPLIER = 2.801585
_METRICS = ["ctr", "linearized_likes"]
_KEY = ["metric", "duration_days"]
_COUNTERS = ["likes", "views"]


def minimum_detectable_effects(
    feed: DataFrame, days: Days, arms: Collection[int]
) -> DataFrame:
    """Compute the minimum detectable effect for each trailing ``duration_days`` of ``days``.

    Users in ``arms`` are pooled and assumed to split evenly over that many arms. ``mde`` is the
    absolute difference between two arms, and ``mde_pct`` is its percentage of mean CTR or likes.
    """
    max_duration = len(days.dates())
    units = col("units")
    duration_window = Window.partitionBy("duration_days")
    total_likes, total_views = (
        F.sum(units * col(name)).over(duration_window) for name in _COUNTERS
    )
    frequencies = _count_units_by_totals(enrolled(feed, arms), days).withColumns(
        {
            "ctr": ctr(),
            "linearized_likes": col("likes")
            - try_divide(total_likes, total_views) * col("views"),
            "mean_likes": total_likes / F.sum(units).over(duration_window),
        }
    )
    values = unpivot_metrics(
        frequencies, ["duration_days", "mean_likes", "units"], _METRICS
    )
    moments = weighted_moments(values, "value", "units", [*_KEY, "mean_likes"])
    grid = feed.sparkSession.range(1, max_duration + 1, 1, 1).select(
        explode(lit(_METRICS)).alias("metric"),
        col("id").cast("int").alias("duration_days"),
    )
    n = zeroifnull("moments.n")
    variance = col("moments.var")
    mde = MDE_Z_MULTIPLIER * sqrt(try_divide(2 * len(arms) * variance, n))
    baseline = when(col("metric") == "ctr", col("moments.mean")).otherwise(
        col("mean_likes")
    )
    return grid.join(moments, _KEY, "left").select(
        *_KEY,
        n.alias("n"),
        variance.alias("variance"),
        mde.alias("mde"),
        percent(mde, baseline).alias("mde_pct"),
    )


def _count_units_by_totals(feed: DataFrame, days: Days) -> DataFrame:
    """Count the ``units`` for each combination of duration, likes and views.

    A user's running totals change only on their active days. Users with the same totals over the
    same range of durations are pre-aggregated before that range is exploded.
    """
    user_window = Window.partitionBy("user_id").orderBy("shortest")
    max_duration = lead("shortest", default=len(days.dates()) + 1).over(user_window) - 1
    running_totals = [F.sum(name).over(user_window).alias(name) for name in _COUNTERS]
    return (
        feed.filter(days.covers())
        .groupBy(
            "user_id", (datediff(day(days.last), "event_date") + 1).alias("shortest")
        )
        .agg(*action_counts())
        .select("shortest", max_duration.alias("longest"), *running_totals)
        .groupBy("shortest", "longest", *_COUNTERS)
        .agg(count("*").alias("units"))
        .withColumn("duration_days", explode(sequence("shortest", "longest")))
        .groupBy("duration_days", *_COUNTERS)
        .agg(*sum_columns(["units"]))
    )
