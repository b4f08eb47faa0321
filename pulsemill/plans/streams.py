"""Queries that run each streaming job until it has processed all available warehouse data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulsemill.functions.times import HOUR, timestamp_literal
from pulsemill.periods import BucketRange
from pulsemill.plans.defaults import CLOSED_BUCKETS, LOG_START_TIME, NOW
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.exports import FEED_FORMAT
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.alerts import watch_forecasts, watch_gaps, watch_quartiles
from pulsemill.streaming.experiments import monitor_experiments
from pulsemill.streaming.exports import follow_exports
from pulsemill.streaming.metrics import (
    correct_closed_buckets,
    publish_closed_buckets,
    track_daily_kpis,
    track_intraday_metrics,
    track_user_activity,
)
from pulsemill.streaming.outages import watch_outages
from pulsemill.streaming.pace import Pace

# Split a large backlog into micro-batches so that committed progress survives a restart.
IN_STEPS = Pace(files_per_batch=10_000)


def stream_intraday_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six metrics per closed 15-minute bucket, including all late-arriving rows."""
    work_dir = new_scratch_path(spark, "stream")
    return _filter_to_bucket_range(
        track_intraday_metrics(Warehouse(spark, data_dir), work_dir, pace=IN_STEPS)
    )


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 15-minute bucket's feed metrics as published one hour after the bucket ended."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    published_df = publish_closed_buckets(warehouse, work_dir, NOW, pace=IN_STEPS)
    return _filter_to_bucket_range(published_df, BucketRange.closed_at(NOW - HOUR))


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU, CTR and 30-day stickiness for each day, including today."""
    return track_daily_kpis(
        Warehouse(spark, data_dir), new_scratch_path(spark, "stream"), pace=IN_STEPS
    )


def stream_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six activity measures per user and day."""
    work_dir = new_scratch_path(spark, "stream")
    return track_user_activity(Warehouse(spark, data_dir), work_dir, pace=IN_STEPS)


def stream_bucket_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected feed metrics for buckets that received late rows after closing."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    publish_closed_buckets(warehouse, work_dir, NOW, pace=IN_STEPS)
    return correct_closed_buckets(warehouse, work_dir)


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day alerts, each evaluated on the data received by the end of its bucket."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    return _filter_to_bucket_range(
        watch_gaps(warehouse, work_dir, f"{work_dir}/outbox", NOW, pace=IN_STEPS)
    )


def stream_iqr_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets where a per-OS metric fell outside the previous day's IQR bounds."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    return _filter_to_bucket_range(
        watch_quartiles(warehouse, work_dir, NOW, pace=IN_STEPS)
    )


def stream_forecast_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return buckets where a metric fell outside its forecast interval, refitted per bucket."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    return _filter_to_bucket_range(
        watch_forecasts(warehouse, work_dir, f"{work_dir}/outbox", NOW, pace=IN_STEPS)
    )


def stream_outage_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's outages, with the count of rows from each outage that arrived late."""
    warehouse = Warehouse(spark, data_dir)
    work_dir = new_scratch_path(spark, "stream")
    return watch_outages(
        warehouse, work_dir, f"{work_dir}/outbox", LOG_START_TIME, NOW, pace=IN_STEPS
    )


def stream_experiment_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Welch's t-test on user CTR for each registered comparison, as of the last event."""
    work_dir = new_scratch_path(spark, "stream")
    return monitor_experiments(Warehouse(spark, data_dir), work_dir, pace=IN_STEPS)


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed export once, as it arrives, and return the ingestion ledger."""
    target_path = new_scratch_path(spark, "events")
    return follow_exports(
        Warehouse(spark, data_dir), target_path, FEED_FORMAT, IN_STEPS
    )


def _filter_to_bucket_range(
    rows: DataFrame, buckets: BucketRange = CLOSED_BUCKETS
) -> DataFrame:
    return rows.filter(col("ts") < timestamp_literal(buckets.end))
