"""Validate fitted models against reference parameter searches and per-user likelihoods."""

import itertools
import math

import numpy as np
import pytest

from pulsemill.operators.mixture import fit_and_assign_clusters
from pulsemill.operators.regression import like_rate_regression
from pulsemill.operators.smoothing_prior import fit_smoothing_prior
from pulsemill.operators.units import unit_metrics_with_attributes
from pulsemill.plans import models
from pulsemill.plans.defaults import EXPERIMENT_WEEK
from pulsemill.plans.experiments_sql import EXPERIMENT_UNITS
from pulsemill.sources.warehouse import Warehouse
from tests.support import frame, run_sql, to_sorted_tuples, units_frame

PROFILED_UNITS_SCHEMA = (
    "treated BOOLEAN, age INT, gender INT, os STRING, likes BIGINT, views BIGINT"
)
PROFILES = list(itertools.product([False, True], [20, 30, 50], [0, 1], ["iOS", None]))
TERMS = ["intercept", "treated", "age", "gender", "ios", "treated_age"]


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "awkward"])
def folder(request, samples, awkward_tables):
    return (
        awkward_tables.folder
        if request.param == "awkward"
        else str(samples / request.param)
    )


def load_valid_units(folder):
    return run_sql(folder, EXPERIMENT_UNITS).to_pandas().query("ctr <= 1")


def beta_binomial_log_likelihood(counts, mean, strength):
    def log_beta(a, b):
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    a, b = mean * strength, (1 - mean) * strength
    return sum(
        log_beta(likes + a, views - likes + b) - log_beta(a, b)
        for likes, views in counts
    )


def mixture_log_weights(likes, views, low_rate, high_rate, high_share):
    return [
        np.log(weight) + likes * np.log(rate) + (views - likes) * np.log1p(-rate)
        for rate, weight in ((low_rate, 1 - high_share), (high_rate, high_share))
    ]


def reference_mixture_log_likelihood(likes, views):
    best = -np.inf
    for params in np.random.default_rng(9).uniform(0.01, 0.99, (12, 3)):
        for _ in range(600):
            log_low, log_high = mixture_log_weights(likes, views, *params)
            p = np.exp(log_high - np.logaddexp(log_low, log_high)).clip(
                1e-300, 1 - 1e-16
            )
            params = [
                (1 - p) @ likes / ((1 - p) @ views),
                p @ likes / (p @ views),
                p.mean(),
            ]
            params = np.clip(params, 1e-12, 1 - 1e-12)
        best = max(best, np.logaddexp(log_low, log_high).sum())
    return best


def check_mixture(clusters_df):
    rows = clusters_df.toPandas()
    (params,) = (
        rows[["low_rate", "high_rate", "high_share"]].drop_duplicates().to_numpy()
    )
    likes = rows.likes.to_numpy(float)
    views = rows.views.to_numpy(float)
    log_low, log_high = mixture_log_weights(likes, views, *params)
    assert params[0] <= params[1]
    assert (
        np.logaddexp(log_low, log_high).sum()
        >= reference_mixture_log_likelihood(likes, views) * (1 + 1e-6) - 1e-9
    )
    assert rows.p_high.to_numpy() == pytest.approx(
        np.exp(log_high - np.logaddexp(log_low, log_high))
    )
    assert (rows.cluster == np.where(rows.p_high > 0.5, "high", "low")).all()
    return rows, params


def design_row(treated, age, gender, os):
    return [1, treated, (age - 30) / 10, gender, os == "iOS", treated * (age - 30) / 10]


def get_coefficients(result):
    return [
        dict(to_sorted_tuples(result, "term", "coefficient"))[term] for term in TERMS
    ]


def test_fitted_prior_maximizes_likelihood_over_parameter_grid(spark, folder):
    units = load_valid_units(folder)
    fits = to_sorted_tuples(models.smoothing_prior_fit(spark, folder))
    assert [fit[0] for fit in fits] == sorted(set(units.exp_group))
    for arm, user_count, mean, strength, log_likelihood in fits:
        counts = units[units.exp_group == arm][["likes", "views"]].to_numpy().tolist()
        assert (user_count, log_likelihood) == pytest.approx(
            (len(counts), beta_binomial_log_likelihood(counts, mean, strength))
        )
        means = [0.99 * mean, mean, 1.01 * mean, 0.1, 0.2, 0.3]
        strengths = [
            0.98 * strength,
            min(1.02 * strength, 1e4),
            *np.geomspace(0.01, 1e4, 13),
        ]
        grid_log_likelihoods = (
            beta_binomial_log_likelihood(counts, m, k) for m in means for k in strengths
        )
        assert max(grid_log_likelihoods) <= log_likelihood + 1e-7


def test_prior_fit_recovers_true_parameters_and_clamps_extreme_arms(spark):
    rng = np.random.default_rng(10)
    views = rng.geometric(0.02, 20_000)
    arms = {
        0: [
            *zip(rng.binomial(views, rng.beta(6, 24, len(views))), views),
            (9, 2),
            (1, 0),
        ],
        1: [(0, 5), (5, 5)] * 10,
        2: [(1, 4)] * 10,
        3: [(0, 5)],
        4: [(5, 5)],
    }
    fits_df = fit_smoothing_prior(units_frame(spark, arms))
    assert to_sorted_tuples(
        fits_df, "exp_group", "users", "prior_mean", "strength"
    ) == [
        (0, 20_000, pytest.approx(0.2, rel=0.02), pytest.approx(30, rel=0.05)),
        pytest.approx((1, 20, 0.5, 0.01), rel=1e-3),
        pytest.approx((2, 10, 0.25, 10_000), rel=1e-3),
    ]


def test_mixture_fits_at_least_as_well_as_em_with_random_restarts(spark, folder):
    rows, _ = check_mixture(models.ctr_mixture_clusters(spark, folder))
    assert sorted(rows.user_id) == sorted(
        load_valid_units(folder).query("exp_group == 2").user_id
    )


def test_mixture_recovers_true_cluster_parameters(spark):
    rng = np.random.default_rng(11)
    views = rng.geometric(0.01, 3000)
    likes = rng.binomial(views, np.where(rng.random(3000) < 0.3, 0.35, 0.12))
    _, params = check_mixture(
        fit_and_assign_clusters(units_frame(spark, {2: zip(likes, views)}))
    )
    assert params == pytest.approx([0.12, 0.35, 0.3], rel=0.07)


@pytest.mark.parametrize(
    "counts",
    [
        [(0, 3), (0, 9)],
        [(3, 3), (0, 9)],
        [(1, 4)],
        [(2 * 10**8, 10**9), *((n % 7, 10) for n in range(200))],
        [
            (21 * 10**7, 10**9),
            (22 * 10**6, 10**8),
            *((n % 7, 10 + n) for n in range(200)),
        ],
    ],
    ids=[
        "no likes",
        "all or nothing",
        "one user",
        "one huge account",
        "two huge accounts",
    ],
)
def test_mixture_is_numerically_stable_on_extreme_arms(spark, counts):
    check_mixture(fit_and_assign_clusters(units_frame(spark, {2: counts})))


def test_regression_log_likelihood_gradient_is_zero_at_solution(spark, folder):
    units = unit_metrics_with_attributes(
        Warehouse(spark, folder).feed(EXPERIMENT_WEEK), [1, 2]
    ).toPandas()
    units = units.query("ctr <= 1 and 10 <= age <= 100 and gender in (0, 1)")
    design_matrix = np.array(
        [*map(design_row, units.exp_group == 2, units.age, units.gender, units.os)]
    )
    result = models.like_rate_regression(spark, folder).toArrow()
    expected_likes = units.views / (
        1 + np.exp(-design_matrix @ get_coefficients(result))
    )
    assert design_matrix.T @ (units.likes - expected_likes) == pytest.approx(
        0, abs=1e-8
    )
    assert set(to_sorted_tuples(result, "users")) == {(len(units),)}


def test_regression_recovers_true_coefficients_with_skewed_view_counts(spark):
    true_coefficients = [-1.4, -0.2, 0.1, 0.05, 0.3, -0.15]
    views = [10**13] + [10**7] * (len(PROFILES) - 1)
    like_rates = 1 / (
        1 + np.exp(-np.array([design_row(*p) for p in PROFILES]) @ true_coefficients)
    )
    rows = [(*p, int(rate * n), n) for p, rate, n in zip(PROFILES, like_rates, views)]
    result = like_rate_regression(frame(spark, rows, PROFILED_UNITS_SCHEMA)).toArrow()
    assert get_coefficients(result) == pytest.approx(true_coefficients, abs=1e-5)


@pytest.mark.parametrize(
    "rows",
    [
        [(*p, 3, 10) for p in PROFILES if p[2] == 1],
        [(*p, 0, 10) for p in PROFILES],
        [(*p, 0 if p[3] else 3, 10) for p in PROFILES],
        [(*p, 3 if p[3] else 10, 10) for p in PROFILES],
        [(*p, {20: 0, 30: 4, 50: 10}[p[1]], 10) for p in PROFILES],
    ],
    ids=[
        "one gender",
        "no likes",
        "iOS never likes",
        "the rest always like",
        "age separates",
    ],
)
def test_regression_returns_nulls_without_unique_finite_mle(spark, rows):
    result = like_rate_regression(frame(spark, rows, PROFILED_UNITS_SCHEMA)).toArrow()
    assert get_coefficients(result) == [None] * 6
