"""Logistic regression of like probability on user attributes and treatment."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from pulsemill.functions.measures import sum_columns
from pulsemill.operators.convergence import ConvergenceError
from pulsemill.operators.shapes import create_literal_df
from pulsemill.operators.units import filter_binomial_units

VALID_AGE_RANGE = (10, 100)
_MAX_NEWTON_ITERATIONS = 100


def like_rate_regression(units_by_side: DataFrame) -> DataFrame:
    """Fit an unpenalised logistic regression of likes per view, one ``coefficient`` per ``term``.

    Expects units with profile attributes and ``treated``, and uses those with a valid age and known
    gender. Age is centred at 30 and scaled to decades. All coefficients are null if the likelihood
    has no unique finite maximum.

    Users with identical features aggregate losslessly into one binomial observation. Spark does
    that aggregation, so the driver fits at most 728 rows: 91 ages x 2 sides x 2 genders x 2 OS
    categories.
    """
    features = _feature_columns()
    is_valid = col("age").between(*VALID_AGE_RANGE) & col("gender").isin(0, 1)
    aggregated_df = (
        filter_binomial_units(units_by_side)
        .filter(is_valid)
        .groupBy(
            *(value.cast("double").alias(name) for name, value in features.items())
        )
        .agg(*sum_columns(["likes", "views"]), count("*").alias("users"))
    )
    data = np.array(sorted(aggregated_df.collect()), float).reshape(
        -1, len(aggregated_df.columns)
    )
    likes, views, users = data[:, len(features) :].T
    coefficients = _maximise_likelihood(data[:, : len(features)], likes, views) or [
        None
    ] * len(features)
    rows = [
        (name, value, int(users.sum())) for name, value in zip(features, coefficients)
    ]
    return create_literal_df(
        units_by_side.sparkSession,
        rows,
        "term STRING, coefficient DOUBLE, users BIGINT",
    )


def _feature_columns() -> dict[str, Column]:
    treated = col("treated").cast("int")
    age = (col("age") - 30) / 10
    return {
        "intercept": lit(1),
        "treated": treated,
        "age": age,
        "gender": col("gender"),
        "ios": col("os").eqNullSafe("iOS"),
        "treated_age": treated * age,
    }


def _maximise_likelihood(
    design: np.ndarray, likes: np.ndarray, views: np.ndarray
) -> list[float] | None:
    """Fit the coefficients with Newton's method, or return None if the Hessian is near-singular.

    That happens on the first iteration if features are collinear, and on a later one if a
    combination of features separates liked views from the rest and the coefficients diverge.
    """
    failures = views - likes

    def log_likelihood(coefficients: np.ndarray) -> float:
        logits = design @ coefficients
        return -likes @ np.logaddexp(0, -logits) - failures @ np.logaddexp(0, logits)

    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        logits = design @ coefficients
        p_like = np.exp(-np.logaddexp(0, -logits))
        p_no_like = np.exp(-np.logaddexp(0, logits))
        # Do not weight this check by views, or one huge account could make the matrix look singular.
        eigenvalues = np.linalg.eigvalsh((design.T * (p_like * p_no_like)) @ design)
        if eigenvalues[0] <= 1e-12 * max(eigenvalues[-1], 1):
            return None
        fisher_information = (design.T * (views * p_like * p_no_like)) @ design
        step = np.linalg.lstsq(
            fisher_information, design.T @ (likes * p_no_like - failures * p_like), 0
        )[0]
        if np.abs(step).max() < 1e-7:
            return (coefficients + step).tolist()
        min_log_likelihood = log_likelihood(coefficients) * (1 + 1e-12)
        while log_likelihood(coefficients + step) < min_log_likelihood:
            step /= 2
        coefficients += step
    raise ConvergenceError("regression", _MAX_NEWTON_ITERATIONS)
