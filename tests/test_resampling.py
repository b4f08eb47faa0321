"""Check random sampling and resampling against single-node NumPy reference implementations."""

import itertools

import numpy as np
import pytest
from pyspark.sql.functions import count_distinct, desc

from pulsemill import scratch
from pulsemill.operators.comparisons import (
    bootstrap_pairs,
    metric_sensitivity,
    sampling_pools,
)
from pulsemill.operators.resampling import sample_units, subsample_tests
from pulsemill.operators.significance import rejection_rate, welch_test
from pulsemill.operators.units import Pair, unit_metrics
from pulsemill.plans import resampling
from pulsemill.plans.defaults import UNTREATED_WEEK
from pulsemill.plans.experiments_sql import EXPERIMENT_UNITS, PLAN_UNITS_CTE
from pulsemill.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    frame,
    run_sql,
    to_sorted_tuples,
    units_frame,
)

PAIRS = [Pair(1, 2)]
# The 97.5th percentile of Student's t distribution with about 1,000 degrees of freedom.
CRITICAL_T = 1.9623


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def units(spark):
    rng = np.random.default_rng(5)
    views = rng.geometric(0.1, (2, 3000))
    return units_frame(
        spark, {arm: zip(rng.binomial(v, 0.2), v) for arm, v in zip((1, 2), views)}
    )


def reference_rejection_pct(control, treatment, sample_size=500, replicates=10_000):
    rng = np.random.default_rng(6)
    a, b = (
        np.array(
            [rng.choice(pool, sample_size, replace=False) for _ in range(replicates)]
        )
        for pool in (np.asarray(control), np.asarray(treatment))
    )
    t = (a.mean(1) - b.mean(1)) / np.sqrt(
        (a.var(1, ddof=1) + b.var(1, ddof=1)) / sample_size
    )
    return 100 * np.mean(abs(t) >= CRITICAL_T)


def reference_bootstrap(arm_pdf, rng, replicates=4000):
    weights = rng.poisson(1, (replicates, len(arm_pdf))).astype(np.float32)
    with np.errstate(invalid="ignore", divide="ignore"):
        return (weights @ arm_pdf.likes.to_numpy("f")) / (
            weights @ arm_pdf.views.to_numpy("f")
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda units, seed: sample_units(units, size=50, seed=seed),
        lambda units, seed: bootstrap_pairs(units, PAIRS, replicates=20, seed=seed),
        lambda units, seed: subsample_tests(
            sampling_pools(units, PAIRS),
            ["ctr"],
            PAIRS,
            replicates=20,
            size=9,
            seed=seed,
        ),
    ],
    ids=["sample", "bootstrap", "subsample"],
)
def test_sampling_depends_only_on_seed(units, draw, monkeypatch):
    baseline = draw(units, 1).toArrow()
    assert to_sorted_tuples(draw(units, 2)) != to_sorted_tuples(baseline)
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    assert_same_rows(draw(units.orderBy(desc("views")).repartition(5), 1), baseline)


def test_samples_are_nested_and_unbiased(units):
    large_sample = sample_units(units, 1500).toPandas()
    assert_same_rows(
        sample_units(units, 1500).where("draw <= 100"), sample_units(units, 100)
    )
    for arm, sample in large_sample.groupby("exp_group"):
        assert sorted(sample.draw) == list(range(1, 1501)) and sample.user_id.is_unique
        assert sample.user_id.mean() == pytest.approx(3000 * arm - 1500, abs=70)
        assert sample.views.mean() == pytest.approx(10, abs=1)


def test_small_arms_are_fully_sampled(spark, folder):
    pools_df = unit_metrics(Warehouse(spark, folder).feed(UNTREATED_WEEK)).dropna()
    sample_df = resampling.arm_user_sample(spark, folder)
    expected_sizes = [
        (arm, min(size, 500))
        for arm, size in to_sorted_tuples(pools_df.groupBy("exp_group").count())
    ]
    assert (
        to_sorted_tuples(sample_df.groupBy("exp_group").agg(count_distinct("user_id")))
        == expected_sizes
    )
    assert set(to_sorted_tuples(sample_df, *pools_df.columns)) <= set(
        to_sorted_tuples(pools_df)
    )


def test_subsamples_are_uniform_and_without_replacement(spark):
    """Each unit's CTR is a distinct power of two, so a sample's sum is a membership bitmask."""
    arms = {
        1: [(2**n, 1) for n in range(10)],
        2: [(2**n, 1) for n in range(13)] + [(5, 0)],
    }
    pools = sampling_pools(units_frame(spark, arms), PAIRS)
    results = subsample_tests(pools, ["ctr"], PAIRS, replicates=3000).toPandas()
    assert sorted(results.replicate) == list(range(1, 3001)) and set(
        results.sample_size
    ) == {5}
    for side, pool_size in (("control", 10), ("treatment", 13)):
        sums = np.rint(5 * results[f"mean_{side}"]).to_numpy(int)
        membership = (sums[:, None] >> np.arange(pool_size)) & 1
        assert (membership.sum(axis=1) == 5).all()
        assert membership.mean(axis=0) == pytest.approx(5 / pool_size, abs=0.04)
        sampled_values = 2.0 ** membership.nonzero()[1].reshape(-1, 5)
        assert results[f"var_{side}"].to_numpy() == pytest.approx(
            sampled_values.var(axis=1, ddof=1)
        )


def test_aa_false_positive_rate_is_five_percent(spark):
    rng = np.random.default_rng(7)
    arm = [(likes, 50) for likes in rng.binomial(50, 0.2, 10_000)]
    pools = sampling_pools(units_frame(spark, {1: arm, 2: arm}), PAIRS)
    p_values = subsample_tests(pools, ["ctr"], PAIRS, size=100).toPandas().p_value
    assert (p_values <= 0.05).mean() == pytest.approx(0.05, abs=0.01)


def test_aa_split_check_matches_replicate_tests_and_numpy_reference(spark, folder):
    pools = (
        unit_metrics(Warehouse(spark, folder).feed(UNTREATED_WEEK)).dropna().toPandas()
    )
    ctr_a, ctr_b = (pools.ctr[pools.exp_group == arm] for arm in (2, 3))
    results = resampling.aa_replicate_tests(spark, folder).toPandas()
    (summary,) = to_sorted_tuples(resampling.aa_split_check(spark, folder))
    assert summary == (
        len(ctr_a),
        len(ctr_b),
        500,
        10_000,
        (results.p_value <= 0.05).sum() / 100,
    )
    assert summary[-1] == pytest.approx(reference_rejection_pct(ctr_a, ctr_b), abs=2)
    for means, pool in ((results.mean_a, ctr_a), (results.mean_b, ctr_b)):
        assert means.mean() == pytest.approx(pool.mean(), abs=5 * means.sem())


def test_metric_sensitivity_matches_numpy_reference(spark, folder):
    pools = run_sql(folder, EXPERIMENT_UNITS).to_pandas().dropna()
    rows = to_sorted_tuples(resampling.metric_sensitivity(spark, folder))
    assert len(rows) == 4
    for control, treatment, metric, sample_size, rejection_pct in rows:
        in_control = pools.exp_group == control
        in_treatment = pools.exp_group == treatment
        control_ctr = pools.likes[in_control].sum() / pools.views[in_control].sum()
        values = (
            pools.ctr if metric == "ctr" else pools.likes - control_ctr * pools.views
        )
        expected = reference_rejection_pct(values[in_control], values[in_treatment])
        assert (sample_size, rejection_pct) == (500, pytest.approx(expected, abs=2))


def test_bootstrap_replicates_match_theoretical_standard_error(spark, folder):
    units_pdf = run_sql(folder, EXPERIMENT_UNITS).to_pandas()
    replicates = resampling.poisson_bootstrap_ctr(spark, folder).toPandas()
    assert sorted(replicates.replicate) == list(range(1, 2001))
    assert (
        replicates.difference == replicates.ctr_treatment - replicates.ctr_control
    ).all()
    assert abs(replicates.ctr_control.corr(replicates.ctr_treatment)) < 0.1
    for arm, ctrs in ((1, replicates.ctr_control), (2, replicates.ctr_treatment)):
        arm_pdf = units_pdf[units_pdf.exp_group == arm]
        pooled_ctr = arm_pdf.likes.sum() / arm_pdf.views.sum()
        std_error = (
            np.linalg.norm(arm_pdf.likes - pooled_ctr * arm_pdf.views)
            / arm_pdf.views.sum()
        )
        assert ctrs.mean() == pytest.approx(pooled_ctr, abs=0.2 * std_error)
        assert ctrs.std() == pytest.approx(std_error, rel=0.1)


def test_planned_intervals_match_per_unit_poisson_bootstrap(spark, awkward_tables):
    units_pdf = run_sql(
        awkward_tables.folder, f"WITH {PLAN_UNITS_CTE} FROM plan_units"
    ).to_pandas()
    rows = to_sorted_tuples(
        resampling.planned_bootstrap_intervals(spark, awkward_tables.folder)
    )
    assert len(rows) == 10
    rng = np.random.default_rng(8)
    for plan_id, difference, ci_low, ci_high in rows:
        control, treatment = (
            units_pdf[(units_pdf.plan_id == plan_id) & (units_pdf.treated == t)]
            for t in (False, True)
        )
        if not (control.views.sum() and treatment.views.sum()):
            assert (difference, ci_low, ci_high) == (None, None, None)
            continue
        observed = (
            treatment.likes.sum() / treatment.views.sum()
            - control.likes.sum() / control.views.sum()
        )
        reference_diffs = reference_bootstrap(
            treatment, rng, 40_000
        ) - reference_bootstrap(control, rng, 40_000)
        reference_diffs = reference_diffs[np.isfinite(reference_diffs)]
        assert difference == pytest.approx(observed)
        assert (
            np.quantile(reference_diffs, 0.01)
            <= ci_low
            <= np.quantile(reference_diffs, 0.04)
        )
        assert (
            np.quantile(reference_diffs, 0.96)
            <= ci_high
            <= np.quantile(reference_diffs, 0.99)
        )


def test_sensitivity_on_tiny_arms_matches_exhaustive_enumeration(spark):
    control = [(1, 10), (2, 10), (2, 10), (0, 3), (9, 40), (3, 2)]
    treatment = [(5, 10), (6, 10), (19, 30), (1, 1), (14, 20), (4, 8), (5, 10)]
    units_df = units_frame(spark, {1: [*control, (4, 0), (0, 0)], 2: treatment})
    control_ctr = sum(likes for likes, _ in control) / sum(
        views for _, views in control
    )
    all_sample_pairs = itertools.product(
        *(itertools.combinations(arm, 3) for arm in (control, treatment))
    )
    rows = [
        (metric, sample_id, bool(treated), value)
        for sample_id, sample_pair in enumerate(all_sample_pairs)
        for treated, sample in enumerate(sample_pair)
        for likes, views in sample
        for metric, value in (
            ("ctr", likes / views),
            ("linearized_likes", likes - control_ctr * views),
        )
    ]
    samples_df = frame(
        spark, rows, "metric STRING, sample INT, treated BOOLEAN, value DOUBLE"
    )
    exact_df = rejection_rate(
        welch_test(samples_df, "value", ["metric", "sample"]), ["metric"]
    )
    estimated_df = metric_sensitivity(units_df, PAIRS)
    assert to_sorted_tuples(estimated_df, "metric", "sample_size", "rejection_pct") == [
        (metric, 3, pytest.approx(exact_pct, abs=2))
        for metric, exact_pct in to_sorted_tuples(exact_df)
    ]
