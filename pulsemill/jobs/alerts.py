"""Alerting jobs for the 15-minute metrics, and jobs that evaluate forecast accuracy."""

from collections.abc import Collection
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulsemill.functions.times import timestamp_literal
from pulsemill.operators.detectors import (
    IQR_MULTIPLIER,
    THRESHOLD,
    filter_alerts,
    with_day_over_day,
    iqr_anomalies,
    get_latest_points,
    threshold_anomalies,
)
from pulsemill.operators.forecast import (
    BAND,
    INTERVAL,
    LOOKBACK_DAYS,
    accuracy,
    backtest,
    forecast,
    forecast_anomalies,
    forecast_chart,
    hold_out,
    with_errors,
)
from pulsemill.operators.incidents import day_overlay, with_notices
from pulsemill.operators.intraday import (
    BOTH_SERVICES,
    METRICS,
    intraday_series,
    silent_periods,
)
from pulsemill.operators.outages import build_outage_notifications
from pulsemill.periods import BucketRange, Days
from pulsemill.scratch import pin
from pulsemill.sources.outbox import ALERTS_CHANNEL, NOTICE_KEY, Outbox
from pulsemill.sources.tables import save_results
from pulsemill.sources.warehouse import Warehouse

STUDY_LOOKBACK_DAYS = 15

# Maps each detector name to its function and default setting: the prediction interval width,
# the day-over-day threshold or the IQR multiplier.
DETECTORS = {
    "forecast": (forecast_anomalies, INTERVAL),
    "threshold": (threshold_anomalies, THRESHOLD),
    "iqr": (iqr_anomalies, IQR_MULTIPLIER),
}


def alert_on_latest(
    warehouse: Warehouse,
    now: datetime,
    outbox: str,
    output: str,
    channel: str = ALERTS_CHANNEL,
    link: str | None = None,
    detector: str = "forecast",
    setting: float | None = None,
    silent_for: timedelta | None = None,
) -> DataFrame:
    """Check the latest closed 15-minute bucket for anomalies and queue alerts.

    All six metrics are compared with two weeks of history, using the ``forecast``, ``threshold`` or
    ``iqr`` detector. Yesterday's and today's series for each alerting metric are saved first, so
    that notifications never link to missing data. Returns the detection result for each metric.

    A bucket can only be checked if both logs have rows in it. If ``silent_for`` is set, a log whose
    latest buckets have been empty for that long triggers a separate notification, once per outage.
    """
    _validate_choice(detector, DETECTORS)
    detect_anomalies, default_setting = DETECTORS[detector]
    setting = default_setting if setting is None else setting
    buckets = BucketRange.closed_at(now, LOOKBACK_DAYS)
    logs = warehouse.logs(buckets)
    scored_df = pin(
        detect_anomalies(with_day_over_day(intraday_series(*logs, buckets)), setting)
    )
    latest_df = get_latest_points(scored_df)

    curves_df = (
        day_overlay(scored_df, buckets.latest.date())
        .filter("alerting")
        .drop("alerting")
    )
    save_results(
        output,
        f"{_format_bucket_label(buckets)}_{detector}_{setting}",
        alert_curves=curves_df,
    )
    notifications_df = with_notices(filter_alerts(latest_df), link)
    if silent_for is not None:
        outages_df = build_outage_notifications(
            _find_silent_logs(*logs, buckets, silent_for)
        )
        notifications_df = notifications_df.unionByName(
            outages_df, allowMissingColumns=True
        )
    Outbox(warehouse.spark, outbox).queue(notifications_df, channel, now)
    return latest_df


def alert_on_gaps(
    warehouse: Warehouse,
    now: datetime,
    outbox: str,
    channel: str = ALERTS_CHANNEL,
    link: str | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Queue all day-over-day alerts from the last two weeks that have not already been queued.

    Returns the alerts added by this run.
    """
    buckets = BucketRange.closed_at(now, LOOKBACK_DAYS)
    series_df = intraday_series(*warehouse.logs(buckets), buckets)
    alerts_df = pin(
        with_notices(filter_alerts(threshold_anomalies(series_df, threshold)), link)
    )
    queued_df = (
        Outbox(warehouse.spark, outbox)
        .queue(alerts_df, channel, now)
        .select(NOTICE_KEY)
    )
    return queued_df.join(alerts_df, "message_key").select(
        *NOTICE_KEY, "ts", "value", "diff", "text"
    )


def study_forecast(
    warehouse: Warehouse,
    now: datetime,
    output: str,
    metric: str = "feed_users",
    held_out: int = 1,
) -> DataFrame:
    """Forecast one metric with its latest buckets held out, and save the accuracy and a chart.

    Returns every bucket with its forecast.
    """
    _validate_choice(metric, METRICS)
    buckets = BucketRange.closed_at(now, STUDY_LOOKBACK_DAYS)
    series_df = intraday_series(*warehouse.logs(buckets), buckets).filter(
        col("metric") == metric
    )
    forecast_df = pin(forecast(hold_out(series_df, held_out)))

    run_id = f"{_format_bucket_label(buckets)}_{metric}_held{held_out}"
    save_results(
        output,
        run_id,
        holdout_accuracy=accuracy(forecast_df),
        holdout_chart=forecast_chart(forecast_df),
    )
    return with_errors(forecast_df)


def backtest_forecast(warehouse: Warehouse, days: Days, output: str) -> DataFrame:
    """Forecast each day from the preceding two weeks, and save the accuracy per metric and day.

    Returns the forecast for each bucket.
    """
    dates = days.dates()
    start = dates[0] - timedelta(LOOKBACK_DAYS)
    end = dates[-1] + timedelta(1)
    buckets = BucketRange(
        datetime.combine(start, time()), datetime.combine(end, time())
    )
    forecast_df = pin(
        backtest(intraday_series(*warehouse.logs(buckets), buckets), days)
    )

    accuracy_df = accuracy(forecast_df, ["metric", "forecast_date"])
    save_results(output, str(days), backtest_accuracy=accuracy_df)
    return forecast_df.select("metric", "ts", "value", *BAND)


def _find_silent_logs(
    feed_df: DataFrame,
    messages_df: DataFrame,
    buckets: BucketRange,
    silent_for: timedelta,
) -> DataFrame:
    return silent_periods(feed_df, messages_df, buckets).filter(
        (col("service") != BOTH_SERVICES)
        & (col("start_ts") <= timestamp_literal(buckets.end - silent_for))
        & (col("end_ts") == timestamp_literal(buckets.end))
    )


def _validate_choice(name: str, choices: Collection[str]) -> None:
    if name not in choices:
        raise ValueError(f"{name!r} is not one of {', '.join(choices)}")


def _format_bucket_label(buckets: BucketRange) -> str:
    return f"{buckets.latest:%Y-%m-%dT%H%M}"
