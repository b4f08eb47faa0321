"""Sketch-based approximate queries, for when exact computation is too expensive."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.sketches import store_user_sketches
from pulsemill.operators import sketches
from pulsemill.plans.experiments import load_experiment_week_units
from pulsemill.scratch import new_scratch_path
from pulsemill.sources.warehouse import Warehouse


def approx_rolling_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, 7-day and 30-day active users per service from stored daily sketches."""
    sketches_df = store_user_sketches(
        Warehouse(spark, data_dir), new_scratch_path(spark, "sketches")
    )
    return sketches.rolling_user_estimates(sketches_df)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30-day feed and messenger users, with their union and intersection."""
    sketches_df = sketches.daily_user_sketches(*Warehouse(spark, data_dir).logs())
    return sketches.audience_overlap_estimates(sketches_df)


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the deciles of user CTR per arm for the experiment week."""
    return sketches.ctr_deciles(load_experiment_week_units(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: users with enough events to skew pooled CTR and message counts."""
    return sketches.find_heavy_hitters(*Warehouse(spark, data_dir).logs())
