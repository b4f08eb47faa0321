"""Queries for 15-minute metrics and day-over-day anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.alerts import alert_on_gaps
from pulsemill.operators import detectors, incidents, intraday
from pulsemill.operators.events import event_counts
from pulsemill.periods import BucketRange
from pulsemill.plans.defaults import (
    CLOSED_BUCKETS,
    LOG_START_TIME,
    NOW,
    RECENT_BUCKETS,
    TODAY,
)
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.outbox import Outbox
from pulsemill.sources.schemas import ALERT_RULES, OUTBOX
from pulsemill.sources.warehouse import Warehouse


def load_metric_series(
    spark: SparkSession, data_dir: str, buckets: BucketRange
) -> DataFrame:
    """Load the six 15-minute metrics for a bucket range in long format."""
    return intraday.intraday_series(*Warehouse(spark, data_dir).logs(buckets), buckets)


def intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per closed 15-minute bucket for today and the previous 14 days."""
    logs = Warehouse(spark, data_dir).logs(RECENT_BUCKETS)
    return intraday.intraday_metrics(*logs, RECENT_BUCKETS)


def intraday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``intraday_metrics`` with missing buckets filled in, so outages show as zeros."""
    logs = Warehouse(spark, data_dir).logs(RECENT_BUCKETS)
    return intraday.intraday_metrics(*logs, RECENT_BUCKETS, fill_gaps=True)


def segment_intraday_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled 15-minute metrics for each os, gender and age segment."""
    logs = Warehouse(spark, data_dir).logs(RECENT_BUCKETS)
    return intraday.segment_grid(event_counts(*logs), RECENT_BUCKETS)


def silent_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages since logging began: consecutive buckets in which a log has no rows."""
    bucket_range = BucketRange(LOG_START_TIME, CLOSED_BUCKETS.end)
    return intraday.silent_periods(*Warehouse(spark, data_dir).logs(), bucket_range)


def late_data_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find metric values that late-arriving rows changed after their bucket closed."""
    return intraday.find_late_revisions(
        *Warehouse(spark, data_dir).logs(), CLOSED_BUCKETS
    )


def threshold_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each metric's closed buckets against the same bucket on the previous day."""
    return detectors.threshold_anomalies(
        load_metric_series(spark, data_dir, CLOSED_BUCKETS)
    )


def iqr_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each metric's closed buckets against the previous day's IQR bounds."""
    return detectors.iqr_anomalies(load_metric_series(spark, data_dir, CLOSED_BUCKETS))


def latest_detector_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the threshold and IQR detector results for the latest bucket."""
    series = load_metric_series(spark, data_dir, RECENT_BUCKETS)
    diff_df = detectors.threshold_anomalies(series).withColumnRenamed(
        "is_alert", "threshold_alert"
    )
    scored_df = detectors.iqr_anomalies(diff_df).withColumnRenamed(
        "is_alert", "iqr_alert"
    )
    return detectors.get_latest_points(scored_df).drop("n_baseline")


def rule_alert_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each configured rule's alert count and last alert time over the full history."""
    rules = Warehouse(spark, data_dir).table(ALERT_RULES)
    return detectors.evaluate_rules(
        load_metric_series(spark, data_dir, CLOSED_BUCKETS), rules
    )


def alert_day_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align today's and yesterday's series by time of day, flagging currently alerting metrics."""
    series = load_metric_series(
        spark, data_dir, BucketRange.closed_at(NOW, lookback_days=1)
    )
    return incidents.day_overlay(detectors.threshold_anomalies(series), TODAY)


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each metric's consecutive day-over-day alerts into one row per incident."""
    return incidents.episodes(
        detectors.filter_alerts(threshold_anomalies(spark, data_dir))
    )


def alert_segment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the os, gender and age that changed most in each likes, views or messages alert."""
    return incidents.segment_breakdown(
        *Warehouse(spark, data_dir).logs(), CLOSED_BUCKETS
    )


def alert_outbox_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue recent day-over-day alerts in a copy of the outbox and return the new ones."""
    warehouse = Warehouse(spark, data_dir)
    outbox_path = new_scratch_path(spark, "outbox")
    Outbox(spark, outbox_path).adopt(warehouse.table(OUTBOX))
    return alert_on_gaps(warehouse, NOW, outbox_path)
