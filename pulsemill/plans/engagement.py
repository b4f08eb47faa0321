"""Daily product metrics over the full event history."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.users import merge_user_registry, store_sessions
from pulsemill.operators import audience, engagement, lifetimes
from pulsemill.periods import Days
from pulsemill.plans.defaults import LOG_START_TIME, TODAY, YESTERDAY
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.warehouse import Warehouse


def daily_feed_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed DAU, likes, views, CTR and views per user for each day."""
    return engagement.daily_feed_kpis(Warehouse(spark, data_dir).feed())


def daily_message_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct senders, messages sent and messages per sender for each day."""
    return engagement.daily_message_kpis(Warehouse(spark, data_dir).messages())


def daily_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU, rolling 30-day MAU and stickiness (DAU/MAU, in percent) per service."""
    return engagement.service_stickiness(*Warehouse(spark, data_dir).logs())


def segment_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed DAU, CTR and stickiness for each OS, gender and age segment."""
    return engagement.segment_feed_kpis(Warehouse(spark, data_dir).feed())


def audience_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split feed DAU by whether users sent a message, both all-time and on the same day."""
    return audience.audience_split(*Warehouse(spark, data_dir).logs())


def audience_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily feed engagement between users who also send messages and feed-only users."""
    return audience.audience_engagement(*Warehouse(spark, data_dir).logs())


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each daily cohort's active and not-yet-churned users on every subsequent day."""
    date_range = Days(LOG_START_TIME.date(), YESTERDAY)
    return lifetimes.cohort_retention(
        *Warehouse(spark, data_dir).logs(date_range), date_range
    )


def user_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-user lifetime stats in three incremental loads: history, yesterday and the rest."""
    warehouse = Warehouse(spark, data_dir)
    target_path = new_scratch_path(spark, "users")
    for cutoff_date in (YESTERDAY, TODAY):
        merge_user_registry(
            warehouse, target_path, datetime.combine(cutoff_date, time())
        )
    return merge_user_registry(warehouse, target_path, datetime.max)


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events across both services with a 30-minute inactivity timeout."""
    return store_sessions(
        Warehouse(spark, data_dir), new_scratch_path(spark, "sessions")
    )
