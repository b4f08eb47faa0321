"""Experiment analyses based on seeded subsampling and bootstrapping."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.jobs.experiments import check_split
from pulsemill.operators import comparisons
from pulsemill.operators.registry import planned_intervals
from pulsemill.operators.resampling import sample_units, subsample_tests
from pulsemill.operators.units import PAIR_COLUMNS, get_arms, unit_metrics
from pulsemill.plans.defaults import MAIN_PAIR, PAIRS, UNTREATED_PAIR, UNTREATED_WEEK
from pulsemill.plans.experiments import load_experiment_week_units
from pulsemill.scratch import new_scratch_path, pin
from pulsemill.sources.schemas import EXPERIMENT_PLANS
from pulsemill.sources.warehouse import Warehouse


def arm_user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 500 users with a non-null CTR per arm in the A/A week."""
    units = unit_metrics(Warehouse(spark, data_dir).feed(UNTREATED_WEEK)).dropna(
        subset=["ctr"]
    )
    return sample_units(units).select(
        "exp_group", "draw", "user_id", "likes", "views", "ctr"
    )


def aa_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the A/A test and return the false positive rate across samples of two untreated arms."""
    output_dir = new_scratch_path(spark, "study")
    return check_split(
        Warehouse(spark, data_dir), UNTREATED_WEEK, UNTREATED_PAIR, output_dir
    )


def aa_replicate_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the p-value, sample means and variances for each of the 10,000 A/A replicates."""
    units = pin(
        unit_metrics(Warehouse(spark, data_dir).feed(UNTREATED_WEEK), UNTREATED_PAIR)
    )
    pools = comparisons.sampling_pools(units, [UNTREATED_PAIR])
    results_df = subsample_tests(pools, ["ctr"], [UNTREATED_PAIR])
    column_mapping = {
        "mean_control": "mean_a",
        "mean_treatment": "mean_b",
        "var_control": "var_a",
        "var_treatment": "var_b",
    }
    renamed_df = results_df.withColumnsRenamed(column_mapping)
    return renamed_df.select(
        "replicate", "sample_size", *column_mapping.values(), "p_value"
    )


def metric_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the power of user CTR and linearized likes per treatment, using 500-user samples."""
    return comparisons.metric_sensitivity(
        pin(load_experiment_week_units(spark, data_dir, get_arms(PAIRS))), PAIRS
    )


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2,000 bootstrap replicates of control and treatment pooled CTR and the difference."""
    units = load_experiment_week_units(spark, data_dir, MAIN_PAIR)
    return comparisons.bootstrap_pairs(units, [MAIN_PAIR]).drop(*PAIR_COLUMNS)


def planned_bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pooled CTR change and its 95% bootstrap CI for each registered comparison."""
    warehouse = Warehouse(spark, data_dir)
    return planned_intervals(warehouse.feed(), warehouse.table(EXPERIMENT_PLANS))
