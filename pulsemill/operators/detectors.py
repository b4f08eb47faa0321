"""Anomaly detectors that score each point of a time series against the previous day.

A series is the ``ts`` and ``value`` rows that share the ``by`` columns. It has up to 96 points a
day, regardless of event volume. Lookbacks use time ranges rather than row offsets, so a gap never
shifts a comparison.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    least,
    lit,
    nanvl,
    percentile,
    row_number,
    try_divide,
    when,
)

from pulsemill.functions.times import DAY, HOUR, epoch_seconds, seconds

SERIES_KEY = ("metric",)
THRESHOLD = 0.3
IQR_MULTIPLIER = 0.1
# Absorbs floating-point error, so a value exactly on a limit never triggers an alert.
TOLERANCE = 1e-9


def relative_diff(value: Column, other: Column) -> Column:
    """Return ``1 - min / max``, from 0 to 1; null if either input is null or both are zero."""
    diff = 1 - try_divide(least(value, other), greatest(value, other))
    return when(value.isNotNull() & other.isNotNull(), diff)


def diff_exceeds(threshold: Column | float = THRESHOLD) -> Column:
    """Return whether ``diff`` exceeds the threshold, or null where it is undefined."""
    return col("diff") - threshold > TOLERANCE


def outside_iqr_bounds(multiple: Column | float = IQR_MULTIPLIER) -> Column:
    """Return whether ``value`` is more than ``multiple`` IQRs below ``q25`` or above ``q75``."""
    value = col("value")
    q25 = col("q25")
    q75 = col("q75")
    margin = when(q75 > q25, (q75 - q25) * multiple).otherwise(0)
    return greatest(q25 - value, value - q75) - margin > TOLERANCE


def alert_flag(breached: Column) -> Column:
    """Return 1 where ``breached`` is true, and 0 where it is false or null."""
    return when(breached, 1).otherwise(0)


def with_day_over_day(series: DataFrame, by: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Add ``day_ago_value``, from exactly 24 hours earlier, and the relative ``diff`` to it."""
    lagged = series.withColumn(
        "day_ago_value", F.max("value").over(_day_ago_window(by, timedelta()))
    )
    return lagged.withColumn("diff", relative_diff(col("value"), col("day_ago_value")))


def with_day_ago_quartiles(
    series: DataFrame, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add the count and the interpolated quartiles of the values 25 to 23 hours earlier."""
    baseline_window = _day_ago_window(by, HOUR)
    return series.withColumns(
        {
            "n_baseline": F.count("value").over(baseline_window).cast("int"),
            "q25": percentile("value", 0.25).over(baseline_window),
            "q75": percentile("value", 0.75).over(baseline_window),
        }
    )


def threshold_anomalies(
    series: DataFrame, threshold: float = THRESHOLD, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``is_alert`` to ``with_day_over_day``. 0.3 flags drops over 30% and rises over 43%."""
    return with_day_over_day(series, by).withColumn(
        "is_alert", alert_flag(diff_exceeds(threshold))
    )


def iqr_anomalies(
    series: DataFrame, multiple: float = IQR_MULTIPLIER, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Add ``is_alert`` to ``with_day_ago_quartiles``, flagging values outside the IQR bounds."""
    is_alert = alert_flag(outside_iqr_bounds(multiple))
    return with_day_ago_quartiles(series, by).withColumn("is_alert", is_alert)


def filter_alerts(scored: DataFrame) -> DataFrame:
    """Return the points flagged by a detector."""
    return scored.filter(col("is_alert") == 1).drop("is_alert")


def is_among_latest(count: int = 1, by: Sequence[str] = SERIES_KEY) -> Column:
    """Return whether a row is among the latest ``count`` points of its series."""
    return row_number().over(Window.partitionBy(*by).orderBy(desc("ts"))) <= count


def get_latest_points(
    series: DataFrame, count: int = 1, by: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Return the latest ``count`` points of each series."""
    return (
        series.withColumn("latest", is_among_latest(count, by))
        .filter("latest")
        .drop("latest")
    )


def evaluate_rules(series: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each rule's number of points ``tested``, number of ``alerts`` and ``last_alert``.

    Baselines are computed once per metric and shared by its rules. A null or NaN setting falls back
    to the detector's default, and a rule with an unknown metric or detector tests no points.
    """
    setting = nanvl("setting", lit(None))
    detector = col("detector")
    breached = when(
        detector == "threshold", diff_exceeds(coalesce(setting, lit(THRESHOLD)))
    ).when(
        detector == "iqr", outside_iqr_bounds(coalesce(setting, lit(IQR_MULTIPLIER)))
    )
    return (
        rules.join(with_day_ago_quartiles(with_day_over_day(series)), "metric", "left")
        .groupBy("rule_id")
        .agg(
            F.count(breached).alias("tested"),
            count_if(breached).alias("alerts"),
            F.max(when(breached, col("ts"))).alias("last_alert"),
        )
    )


def _day_ago_window(by: Sequence[str], half_width: timedelta) -> WindowSpec:
    series_window = Window.partitionBy(*by).orderBy(epoch_seconds(col("ts")))
    return series_window.rangeBetween(
        -seconds(DAY + half_width), -seconds(DAY - half_width)
    )
