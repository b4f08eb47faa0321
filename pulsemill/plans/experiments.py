"""Experiment analyses, with their underlying per-user metrics and statistical tests."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.experiments import report_ab_test, report_linearized_likes
from pulsemill.operators import circles, comparisons, planning, registry, units
from pulsemill.operators.histograms import histogram
from pulsemill.operators.shapes import unpivot_metrics
from pulsemill.plans.defaults import (
    EXPERIMENT_WEEK,
    MAIN_PAIR,
    PAIRS,
    UNTREATED_HISTORY,
    UNTREATED_WEEK,
)
from pulsemill.scratch import new_scratch_path, pin
from pulsemill.sources.schemas import EXPERIMENT_PLANS
from pulsemill.sources.warehouse import Warehouse


def experiment_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likes, views and CTR per arm and user for the experiment week."""
    return load_experiment_week_units(spark, data_dir)


def load_experiment_week_units(
    spark: SparkSession, data_dir: str, arms: Collection[int] | None = None
) -> DataFrame:
    """Load per-user metrics for the experiment week, optionally filtered to ``arms``."""
    return units.unit_metrics(Warehouse(spark, data_dir).feed(EXPERIMENT_WEEK), arms)


def arm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size, pooled CTR, and mean and variance of user CTR for each arm."""
    return units.arm_summary(load_experiment_week_units(spark, data_dir))


def smoothed_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's raw CTR and their CTR smoothed towards the arm's pooled CTR."""
    smoothed_df = units.with_smoothed_ctr(
        pin(load_experiment_week_units(spark, data_dir))
    )
    return smoothed_df.select("exp_group", "user_id", "ctr", "arm_ctr", "smoothed_ctr")


def linearized_user_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's linearized likes: ``likes - control_ctr * views``."""
    labeled_df = units.with_sides(
        pin(load_experiment_week_units(spark, data_dir, units.get_arms(PAIRS))), PAIRS
    )
    return units.with_linearized_likes(labeled_df).select(
        "exp_group",
        "user_id",
        "control_group",
        "likes",
        "views",
        "control_ctr",
        "linearized_likes",
    )


def bucket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pooled CTR and the 0.9 quantile of user CTR for each arm's 50 hash buckets."""
    return units.bucket_metrics(load_experiment_week_units(spark, data_dir))


def user_metric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build control and treatment histograms of raw CTR, smoothed CTR and linearized likes."""
    smoothed_df = units.with_smoothed_ctr(
        pin(load_experiment_week_units(spark, data_dir, MAIN_PAIR))
    )
    user_metrics_df = units.with_linearized_likes(
        units.with_sides(smoothed_df, [MAIN_PAIR])
    )
    long_df = unpivot_metrics(
        user_metrics_df, ["exp_group"], ["ctr", "smoothed_ctr", "linearized_likes"]
    )
    return histogram(long_df, ["exp_group"]).withColumnRenamed("count", "users")


def bucket_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build control and treatment histograms of pooled CTR and CTR quantile per hash bucket."""
    buckets_df = pin(
        units.bucket_metrics(load_experiment_week_units(spark, data_dir, MAIN_PAIR))
    )
    long_df = unpivot_metrics(buckets_df, ["exp_group"], ["bucket_ctr", "ctr_quantile"])
    return histogram(long_df, ["exp_group"]).withColumnRenamed("count", "buckets")


def ab_test_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/B analysis and return Welch and Mann-Whitney results for three CTR variants."""
    output_dir = new_scratch_path(spark, "study")
    return report_ab_test(
        Warehouse(spark, data_dir), EXPERIMENT_WEEK, MAIN_PAIR, output_dir
    )


def linearized_likes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the linearization analysis and return CTR and linearized likes tests per experiment."""
    output_dir = new_scratch_path(spark, "study")
    return report_linearized_likes(
        Warehouse(spark, data_dir), EXPERIMENT_WEEK, PAIRS, output_dir
    )


def experiment_segment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the treatment effect on user CTR within each OS, gender and age segment."""
    return comparisons.compare_segments(
        Warehouse(spark, data_dir).feed(EXPERIMENT_WEEK), MAIN_PAIR
    )


def experiment_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each experiment's linearized likes cumulatively through each day of the week."""
    return comparisons.compare_cumulative_by_day(
        Warehouse(spark, data_dir).feed(), EXPERIMENT_WEEK, PAIRS
    )


def experiment_message_guardrail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the feed experiments affect the guardrail metric, messages sent per user."""
    return comparisons.message_guardrail(
        *Warehouse(spark, data_dir).logs(EXPERIMENT_WEEK), PAIRS
    )


def experiment_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a difference-in-differences test on user CTR between the A/A and experiment weeks."""
    feed_df = Warehouse(spark, data_dir).feed()
    return comparisons.compare_before_after(
        feed_df, UNTREATED_WEEK, EXPERIMENT_WEEK, PAIRS
    )


def planned_welch_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on CTR and linearized likes for every registered experiment plan."""
    warehouse = Warehouse(spark, data_dir)
    return registry.planned_welch_tests(
        warehouse.feed(), warehouse.table(EXPERIMENT_PLANS)
    )


def planned_mann_whitney_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test on user CTR for every registered experiment plan."""
    warehouse = Warehouse(spark, data_dir)
    return registry.planned_rank_tests(
        warehouse.feed(), warehouse.table(EXPERIMENT_PLANS)
    )


def planned_split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registered experiment plan for sample ratio mismatch and users in both arms."""
    warehouse = Warehouse(spark, data_dir)
    return registry.split_audit(warehouse.feed(), warehouse.table(EXPERIMENT_PLANS))


def message_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutual contacts, the units for messenger experiments."""
    return circles.find_message_communities(Warehouse(spark, data_dir).messages())


def experiment_duration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minimum detectable effect for each experiment duration from historical data."""
    feed_df = Warehouse(spark, data_dir).feed(UNTREATED_HISTORY)
    return planning.minimum_detectable_effects(
        feed_df, UNTREATED_HISTORY, units.get_arms(PAIRS)
    )
