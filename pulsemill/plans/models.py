"""Models of user like rates, fitted on the experiment week."""

from pyspark.sql import DataFrame, SparkSession

from pulsemill.operators import regression
from pulsemill.operators.mixture import fit_and_assign_clusters
from pulsemill.operators.smoothing_prior import fit_smoothing_prior
from pulsemill.operators.units import unit_metrics_with_attributes, with_sides
from pulsemill.plans.defaults import EXPERIMENT_WEEK, MAIN_PAIR
from pulsemill.plans.experiments import load_experiment_week_units
from pulsemill.scratch import pin
from pulsemill.sources.warehouse import Warehouse


def smoothing_prior_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the optimal smoothing strength per arm, as an alternative to a fixed value."""
    return fit_smoothing_prior(load_experiment_week_units(spark, data_dir))


def ctr_mixture_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster treated users into negative and positive responders with a CTR mixture model."""
    treatment_df = pin(
        load_experiment_week_units(spark, data_dir, [MAIN_PAIR.treatment]).drop(
            "exp_group", "ctr"
        )
    )
    return fit_and_assign_clusters(treatment_df)


def like_rate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of age, gender, OS and treatment on the odds of a like."""
    units_df = unit_metrics_with_attributes(
        Warehouse(spark, data_dir).feed(EXPERIMENT_WEEK), MAIN_PAIR
    )
    return regression.like_rate_regression(with_sides(units_df, [MAIN_PAIR]))
