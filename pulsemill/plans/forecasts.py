"""Forecast-based alerts and forecast accuracy evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemill.functions.times import day
from pulsemill.jobs.alerts import (
    STUDY_LOOKBACK_DAYS,
    alert_on_latest,
    backtest_forecast,
    study_forecast,
)
from pulsemill.operators import forecast
from pulsemill.operators.events import feed_counts
from pulsemill.operators.forecast import BAND
from pulsemill.operators.intraday import segment_grid
from pulsemill.operators.shapes import SEGMENT_COLUMNS, unpivot_metrics
from pulsemill.periods import BucketRange
from pulsemill.plans.defaults import LAST_WEEK, NOW, RECENT_BUCKETS, TODAY
from pulsemill.plans.monitoring import load_metric_series
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.warehouse import Warehouse

FEED_METRICS = ("feed_users", "likes", "views")
HELD_OUT_BUCKETS = 4


def forecast_alert_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast alert job and return each metric's status in the latest 15-minute bucket."""
    warehouse = Warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "alerts")
    dashboard_link = spark.conf.get(
        "spark.pulsemill.dashboard", f"{output_dir}/alert_curves"
    )
    results_df = alert_on_latest(
        warehouse, NOW, f"{output_dir}/outbox", output_dir, link=dashboard_link
    )
    return results_df.select(
        "metric", "ts", "value", "diff", *BAND, "error_pct", "is_alert"
    )


def segment_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest 15-minute bucket against the forecast for each segment and feed metric."""
    key_columns = [*SEGMENT_COLUMNS, "metric"]
    feed_df = Warehouse(spark, data_dir).feed(RECENT_BUCKETS)
    grid_df = segment_grid(feed_counts(feed_df), RECENT_BUCKETS)
    series_df = unpivot_metrics(
        grid_df, [*SEGMENT_COLUMNS, "ts"], FEED_METRICS, "bigint"
    )
    results_df = forecast.verdicts_at(series_df, RECENT_BUCKETS.latest, key_columns)
    return results_df.select(*key_columns, "value", *BAND, "coverage", "is_alert")


def forecast_holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the holdout evaluation on feed users and return actuals and forecasts per bucket."""
    fitted_df = study_forecast(
        Warehouse(spark, data_dir), NOW, new_scratch_path(spark, "study")
    )
    y = col("value").cast("bigint").alias("y")
    return fitted_df.select("ts", y, "held_out", *BAND, "error", "pct_error")


def forecast_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's last 100 values, with forecast and interval for the held-out last hour."""
    series_df = load_metric_series(
        spark, data_dir, BucketRange.closed_at(NOW, STUDY_LOOKBACK_DAYS)
    )
    return forecast.forecast_chart(
        forecast.forecast(forecast.hold_out(series_df, HELD_OUT_BUCKETS))
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the last seven days and return actuals and day-ahead forecasts per bucket."""
    return backtest_forecast(
        Warehouse(spark, data_dir), LAST_WEEK, new_scratch_path(spark, "study")
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's errors for the forecast fitted up to midnight, to compare with the baseline."""
    return forecast.accuracy(
        forecast.forecast(_load_series_with_holdout(spark, data_dir))
    )


def seasonal_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return today's errors for a linear trend plus time-of-day means, fitted up to midnight."""
    return forecast.accuracy(
        forecast.seasonal_baseline(_load_series_with_holdout(spark, data_dir))
    )


def _load_series_with_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    series_df = load_metric_series(spark, data_dir, RECENT_BUCKETS)
    return series_df.withColumn("held_out", col("ts").cast("date") == day(TODAY))
