"""Queries for per-user daily activity and its summary by os, gender and age."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.slices import (
    SummaryTable,
    adopt_slices,
    backfill_slices,
    load_daily_slices,
    refresh_slices,
    repair_slices,
)
from pulsemill.operators import activity
from pulsemill.operators.slices import dimension_slices, refresh_plan
from pulsemill.periods import Days, event_date_filter
from pulsemill.plans.defaults import NOW, TODAY, YESTERDAY
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.schemas import SLICE_LOADS
from pulsemill.sources.warehouse import Warehouse


def user_message_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages sent and received, and distinct recipients and senders, per user and day."""
    return activity.user_message_activity(Warehouse(spark, data_dir).messages())


def user_activity_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily user activity for both services, including send-only and receive-only users."""
    return activity.user_activity(*Warehouse(spark, data_dir).logs())


def feed_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed users' daily feed and message activity, the input to the daily summary."""
    return activity.user_activity(
        *Warehouse(spark, data_dir).logs(), feed_users_only=True
    )


def daily_slices_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load on a copy of the legacy table and return yesterday's slices."""
    warehouse = Warehouse(spark, data_dir)
    target_path = new_scratch_path(spark, "slices")
    adopt_slices(warehouse, target_path)
    return load_daily_slices(warehouse, target_path, TODAY, NOW).drop("loaded_at")


def slices_all_users_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the summary over the full history, including messenger-only users."""
    target_path = new_scratch_path(spark, "slices")
    return backfill_slices(Warehouse(spark, data_dir), target_path, now=NOW).drop(
        "loaded_at"
    )


def slices_refresh_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag past dates that are missing from the summary or stale due to late-arriving rows."""
    warehouse = Warehouse(spark, data_dir)
    past_dates = Days(last=YESTERDAY)
    loads_df = warehouse.table(SLICE_LOADS).filter(past_dates.covers())
    return refresh_plan(*warehouse.logs(past_dates), loads_df).drop("last_arrival")


def slices_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a copy of the legacy table and return it with a ``refreshed`` flag."""
    warehouse = Warehouse(spark, data_dir)
    path = new_scratch_path(spark, "slices")
    adopt_slices(warehouse, path)
    is_refreshed = event_date_filter(refresh_slices(warehouse, path, NOW))
    return (
        SummaryTable(spark, path)
        .slices()
        .drop("loaded_at")
        .withColumn("refreshed", is_refreshed)
    )


def slice_loads_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the legacy table by slice, with each slice's original row count in ``copies``."""
    return repair_slices(Warehouse(spark, data_dir), new_scratch_path(spark, "slices"))


def slices_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy loader's summary, bugs included, to reconcile historical figures."""
    return dimension_slices(
        activity.legacy_user_activity(*Warehouse(spark, data_dir).logs())
    )
