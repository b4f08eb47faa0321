import math
from collections import Counter

import numpy as np
import pytest

from pulsemill.operators.histograms import histogram
from pulsemill.operators.significance import mann_whitney_test, welch_test
from pulsemill.operators.units import (
    PAIR_COLUMNS,
    Pair,
    bucket_metrics,
    with_linearized_likes,
    with_smoothed_ctr,
    with_sides,
)
from tests.support import frame, to_sorted_tuples, units_frame

SAMPLES_SCHEMA = "test INT, treated BOOLEAN, value DOUBLE"


@pytest.fixture(scope="module")
def small_arms(spark):
    arms = {
        1: [(1, 10), (2, 10), (4, 20), (3, 10)],
        2: [(2, 10), (8, 20), (5, 10), (6, 10)],
    }
    return with_sides(units_frame(spark, arms), [Pair(1, 2)])


def samples_frame(spark, control, treatment):
    rows = [(0, False, v) for v in control] + [(0, True, v) for v in treatment]
    return frame(spark, rows, SAMPLES_SCHEMA).repartition(7)


def test_welch_matches_worked_example(small_arms):
    (result,) = to_sorted_tuples(
        welch_test(small_arms, "ctr", PAIR_COLUMNS), "t", "df", "p_value", "effect"
    )
    assert result == pytest.approx((-2.377217, 4.303336, 0.071673, 0.225), abs=1e-6)


def test_mann_whitney_matches_worked_example_with_ties(small_arms):
    (result,) = to_sorted_tuples(
        mann_whitney_test(small_arms, "ctr", PAIR_COLUMNS), "u", "p_value"
    )
    assert result == pytest.approx((2, 0.103754), abs=1e-6)


def test_smoothing_uses_own_arm_ctr_and_linearization_uses_control_ctr(small_arms):
    rows = to_sorted_tuples(
        with_linearized_likes(with_smoothed_ctr(small_arms)),
        "user_id",
        "smoothed_ctr",
        "linearized_likes",
    )
    _, smoothed, linearized = zip(*rows)
    assert smoothed[::4] == pytest.approx((2 / 15, 4.1 / 15))
    assert linearized == pytest.approx((-1, 0, 0, 1, 0, 4, 3, 4))


def test_arm_can_belong_to_multiple_pairs(spark):
    units_df = units_frame(spark, {1: [(1, 2)], 2: [(1, 4)], 3: [(1, 8)]})
    paired_df = with_sides(units_df, [Pair(1, 2), Pair(2, 1), Pair(1, 2)])
    assert to_sorted_tuples(
        with_linearized_likes(paired_df),
        "control_group",
        "exp_group",
        "linearized_likes",
    ) == [
        *((1, 1, 0), (1, 2, -1)),
        *((2, 1, 0.5), (2, 2, 0)),
    ]


@pytest.mark.parametrize(
    ("control", "treatment", "welch_defined", "ranks_defined"),
    [
        ([0.1] * 70, [0.7] * 30, False, True),
        ([0.1] * 70, [0.1] * 30, False, False),
        ([0.1], [0.2, 0.3], False, True),
        ([None], [0.2, 0.3], False, False),
        ([0.1, 0.1], [0.2, 0.3], True, True),
    ],
)
def test_degenerate_samples_return_nulls(
    spark, control, treatment, welch_defined, ranks_defined
):
    samples_df = samples_frame(spark, control, treatment)
    (welch_result,) = to_sorted_tuples(
        welch_test(samples_df, "value", ["test"]), "t", "df", "p_value"
    )
    assert [value is not None for value in welch_result] == [welch_defined] * 3
    assert (
        mann_whitney_test(samples_df, "value", ["test"]).first().p_value is not None
    ) == ranks_defined


def test_mann_whitney_across_partitions_matches_brute_force(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = np.random.default_rng(3)
    control = np.concatenate([rng.integers(0, 900, 700) / 100, np.zeros(500)])
    treatment = np.concatenate([rng.integers(0, 1000, 600) / 100, np.zeros(400)])
    samples_df = samples_frame(session, control + 1e-15, treatment)

    u = (1 + np.sign(control[:, None] - treatment)).sum() / 2
    num_pairs = len(control) * len(treatment)
    n = len(control) + len(treatment)
    tie_term = sum(
        count**3 - count for count in Counter([*control, *treatment]).values()
    )
    z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
        num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    (result,) = to_sorted_tuples(
        mann_whitney_test(samples_df, "value", ["test"]), "u", "p_value"
    )
    assert result == (u, pytest.approx(math.erfc(z / math.sqrt(2))))


def test_only_mann_whitney_detects_bimodal_treatment_with_equal_mean(spark):
    rng = np.random.default_rng(4)
    control = rng.normal(0.2, 0.03, 2000)
    treatment = np.concatenate(
        [rng.normal(0.15, 0.03, 1500), rng.normal(0.35, 0.03, 500)]
    )
    samples_df = samples_frame(spark, control, treatment)
    assert welch_test(samples_df, "value", ["test"]).first().p_value > 0.05
    assert mann_whitney_test(samples_df, "value", ["test"]).first().p_value < 1e-6


@pytest.mark.parametrize(
    ("quantile", "expected"), [(0.9, 10), (0.7, 8), (0.0, 1), (1.0, 10)]
)
def test_bucket_quantile_is_not_interpolated(spark, quantile, expected):
    units_df = units_frame(
        spark, {1: [(3, 0), *((likes, 1) for likes in range(1, 11))]}
    )
    assert to_sorted_tuples(bucket_metrics(units_df, 1, quantile)) == [
        (1, 0, 11, 5.8, expected)
    ]


def test_histogram_edges(spark):
    rows = [("spread", v) for v in (0, 1, 2, 3, 4, None)] + [("flat", 7)] * 2
    counts_df = histogram(frame(spark, rows, "metric STRING, value DOUBLE"), bins=2)
    assert to_sorted_tuples(counts_df) == [
        ("flat", 0, 2, 7, 7),
        ("spread", 0, 2, 0, 4),
        ("spread", 1, 3, 0, 4),
    ]
