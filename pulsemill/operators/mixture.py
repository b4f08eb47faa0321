"""Two-component binomial mixture of like rates, to separate negative and positive responders."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    try_divide,
    when,
    zeroifnull,
)

from pulsemill.functions.measures import total
from pulsemill.operators.convergence import ConvergenceError
from pulsemill.operators.units import filter_binomial_units
from pulsemill.scratch import pin

# Resolution of the binned summary: bins per doubling of views, and CTR steps. With 64-bit counts
# the summary has at most 63 * 16 * 129 rows, regardless of the number of users.
_VIEW_STEPS, _CTR_STEPS = 16, 128
_EPSILON = 1e-15
_SEARCH_STEPS, _SEARCH_TOLERANCE = 200_000, 1e-10
_EXACT_STEPS, _EXACT_TOLERANCE = 2_000, 1e-8


class BinomialMixture(NamedTuple):
    """Two binomial like rates and the mixing weight of the high-rate component."""

    low_rate: float
    high_rate: float
    high_share: float


def fit_mixture(units: DataFrame) -> BinomialMixture | None:
    """Fit the mixture by expectation-maximisation (EM), or return None if no units are usable.

    The likelihood has several local maxima and EM converges slowly, so multiple initializations are
    first run on a binned summary of bounded size. The best fit is then refined on the exact counts,
    with one aggregation per iteration.
    """
    frequencies = pin(
        filter_binomial_units(units)
        .groupBy("likes", "views")
        .agg(count("*").alias("users"))
    )
    summary = _collect_binned_summary(frequencies)
    if not len(summary):
        return None
    mixture = _fit_best_mixture(*summary.T)
    prev_log_likelihood = -math.inf
    for _ in range(_EXACT_STEPS):
        mixture, log_likelihood = _exact_em_step(frequencies, mixture)
        if log_likelihood - prev_log_likelihood <= _EXACT_TOLERANCE * abs(
            log_likelihood
        ):
            break
        prev_log_likelihood = log_likelihood
    else:
        raise ConvergenceError("mixture", _EXACT_STEPS)
    low_rate, high_rate, high_share = mixture
    return (
        mixture
        if low_rate <= high_rate
        else BinomialMixture(high_rate, low_rate, 1 - high_share)
    )


def assign_clusters(units: DataFrame, mixture: BinomialMixture) -> DataFrame:
    """Add the mixture parameters and each unit's high-rate posterior ``p_high`` and ``cluster``."""
    log_low, log_high = _log_weights(mixture)
    params = {name: lit(value) for name, value in mixture._asdict().items()}
    scored = filter_binomial_units(units).withColumns(
        {**params, "p_high": 1 / (1 + exp(log_low - log_high))}
    )
    return scored.withColumn(
        "cluster", when(col("p_high") > 0.5, "high").otherwise("low")
    )


def fit_and_assign_clusters(units: DataFrame) -> DataFrame:
    """Fit the mixture and assign clusters. ``units`` is read twice, so ``pin`` it first."""
    return assign_clusters(units, fit_mixture(units) or BinomialMixture(0.5, 0.5, 0.5))


def _log_weights(mixture: BinomialMixture) -> list[Column]:
    """Return each component's weighted likelihood per unit, in log space to avoid underflow."""
    low_rate, high_rate, high_share = mixture
    likes = col("likes")
    non_likes = col("views") - col("likes")
    return [
        math.log(weight) + likes * math.log(rate) + non_likes * math.log1p(-rate)
        for rate, weight in ((low_rate, 1 - high_share), (high_rate, high_share))
    ]


def _exact_em_step(
    frequencies: DataFrame, mixture: BinomialMixture
) -> tuple[BinomialMixture, float]:
    """Run one EM step; return the updated mixture and the log-likelihood of the input mixture."""
    log_low, log_high = _log_weights(mixture)
    users = col("users")
    low_users = users / (1 + exp(log_high - log_low))
    high_users = users / (1 + exp(log_low - log_high))
    rates = [
        zeroifnull(
            try_divide(total(weight * col("likes")), total(weight * col("views")))
        )
        for weight in (low_users, high_users)
    ]
    log_marginal = greatest(log_low, log_high) + log1p(exp(-F.abs(log_low - log_high)))
    *estimates, log_likelihood = frequencies.agg(
        *rates, total(high_users) / total(users), total(users * log_marginal)
    ).first()
    return (
        BinomialMixture(*np.clip(estimates, _EPSILON, 1 - _EPSILON).tolist()),
        log_likelihood,
    )


def _collect_binned_summary(frequencies: DataFrame) -> np.ndarray:
    """Bin units by views and CTR, and collect each bin's mean likes, mean views and user count."""
    users = col("users")
    means = [total(users * col(name)) / total(users) for name in ("likes", "views")]
    bins = frequencies.groupBy(
        floor(_VIEW_STEPS * log2("views")).alias("size"),
        floor(_CTR_STEPS * col("likes") / col("views")).alias("rate"),
    )
    return np.array(
        sorted(bins.agg(*means, total(users)).drop("size", "rate").collect()), float
    )


def _initial_splits(likes: np.ndarray, views: np.ndarray) -> np.ndarray:
    """Return initial assignments, split at CTR quantiles and around the bins with most views."""
    ctrs = likes / views
    thresholds = np.quantile(np.unique(ctrs), np.linspace(0, 1, 13)[:-1])[:, None]
    top_view_ctrs = ctrs[np.argsort(views)[-3:], None]
    return np.concatenate(
        [ctrs > thresholds, ctrs > top_view_ctrs, ctrs >= top_view_ctrs]
    )


def _fit_best_mixture(
    likes: np.ndarray, views: np.ndarray, users: np.ndarray
) -> BinomialMixture:
    """Run vectorized EM from all initial splits and return the fit with the highest likelihood."""
    p_high = np.where(_initial_splits(likes, views), 1 - _EPSILON, _EPSILON)
    posteriors = np.stack([1 - p_high, p_high])
    prev_log_likelihoods = -np.inf
    for _ in range(_SEARCH_STEPS):
        rates = (posteriors @ (users * likes)) / np.maximum(
            posteriors @ (users * views), _EPSILON
        )
        rates = np.clip(rates, _EPSILON, 1 - _EPSILON)[..., None]
        shares = np.clip(posteriors @ users / users.sum(), _EPSILON, 1 - _EPSILON)[
            ..., None
        ]
        log_weights = (
            np.log(shares) + likes * np.log(rates) + (views - likes) * np.log1p(-rates)
        )
        log_marginal = np.logaddexp(*log_weights)
        posteriors = np.exp(log_weights - log_marginal)
        log_likelihoods = log_marginal @ users
        if np.all(
            log_likelihoods - prev_log_likelihoods
            <= _SEARCH_TOLERANCE * np.abs(log_likelihoods)
        ):
            break
        prev_log_likelihoods = log_likelihoods
    else:
        raise ConvergenceError("coarse mixture", _SEARCH_STEPS)
    best = np.argmax(log_likelihoods)
    return BinomialMixture(*rates[:, best, 0].tolist(), shares[1, best, 0].item())
