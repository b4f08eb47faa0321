"""Empirical Bayes estimation of the prior used to smooth user CTR."""

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, stack

from pulsemill.operators.units import filter_binomial_units

STRENGTH_RANGE = (0.01, 10_000)
_SCHEMA = "exp_group INT, users BIGINT, prior_mean DOUBLE, strength DOUBLE, log_likelihood DOUBLE"
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


def fit_smoothing_prior(units: DataFrame) -> DataFrame:
    """Fit each arm's beta-binomial ``prior_mean`` and ``strength`` by maximum likelihood.

    The strength can be passed to ``with_smoothed_ctr``. Arms in which no views, or all views, were
    liked are omitted.

    The log-likelihood decomposes into separate sums over likes, views and views without a like, so
    Spark reduces each arm to three histograms and only those are fitted. A histogram's distinct
    counts sum to at most the arm's total views, which bounds its size by about sqrt(2 * views).
    """
    likes, views = col("likes"), col("views")
    stacked_counts = stack(
        lit(3), lit("likes"), likes, lit("misses"), views - likes, lit("views"), views
    )
    histograms = (
        filter_binomial_units(units)
        .select("exp_group", stacked_counts.alias("part", "count"))
        .groupBy("exp_group", "part", "count")
        .agg(count("*").alias("users"))
    )
    return histograms.groupBy("exp_group").applyInPandas(_fit_arm, _SCHEMA)


def _fit_arm(tallies: pd.DataFrame) -> pd.DataFrame:
    histograms = {
        part: (rows["count"].to_numpy(float), rows["users"].to_numpy(float))
        for part, rows in tallies.sort_values("count").groupby("part")
    }
    if not histograms["likes"][0].any() or not histograms["misses"][0].any():
        return pd.DataFrame()

    def sum_log_rising_factorials(part: str, base: float) -> float:
        counts, users = histograms[part]
        return users @ (_log_gamma(counts + base) - math.lgamma(base))

    def fit_mean(log_strength: float) -> tuple[float, float]:
        """Return the best mean and its log-likelihood, which is concave so one search suffices."""
        k = math.exp(log_strength)
        mean, partial_log_likelihood = _golden_section_search(
            lambda m: sum_log_rising_factorials("likes", m * k)
            + sum_log_rising_factorials("misses", (1 - m) * k),
            0,
            1,
        )
        return mean, partial_log_likelihood - sum_log_rising_factorials("views", k)

    grid = np.linspace(*np.log(STRENGTH_RANGE), 25)
    best_index = int(np.argmax([fit_mean(point)[1] for point in grid]))
    bracket = grid[max(best_index - 1, 0)], grid[min(best_index + 1, len(grid) - 1)]
    log_strength, _ = _golden_section_search(lambda point: fit_mean(point)[1], *bracket)
    mean, log_likelihood = fit_mean(log_strength)
    arm = tallies["exp_group"].iloc[0]
    users = int(histograms["views"][1].sum())
    return pd.DataFrame([(arm, users, mean, math.exp(log_strength), log_likelihood)])


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> tuple[float, float]:
    """Return the argmax and maximum of a unimodal function on the open interval (low, high)."""
    step_ratio = (3 - math.sqrt(5)) / 2
    best = low + step_ratio * (high - low)
    best_value = objective(best)
    while high - low > 1e-9:
        probe = best + step_ratio * (
            high - best if high - best > best - low else low - best
        )
        probe_value = objective(probe)
        if probe_value > best_value:
            best, best_value, probe = probe, probe_value, best
        low, high = (probe, high) if probe < best else (low, probe)
    return best, best_value
