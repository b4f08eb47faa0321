"""End-to-end comparisons of experiment arms. Results cover every pair, even those without users.

Functions that take ``units`` read it more than once, so materialize it with ``pin`` first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    sequence,
    try_divide,
)

from pulsemill.functions.measures import is_like, is_view, is_signed_in, sum_columns
from pulsemill.functions.times import day
from pulsemill.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    SAMPLE_SIZE,
    SEED,
    SUBSAMPLE_REPLICATES,
    poisson_bootstrap,
    count_units_per_side,
    subsample_tests,
    with_sample_size,
)
from pulsemill.operators.shapes import (
    SEGMENT_COLUMNS,
    unpivot_metrics,
    explode_segments,
    create_literal_df,
)
from pulsemill.operators.significance import (
    SIZE_COLUMNS,
    WELCH_COLUMNS,
    WELCH_COLUMNS_WITH_MEANS,
    fill_missing_comparisons,
    mann_whitney_test,
    rejection_rate,
    welch_test,
)
from pulsemill.operators.units import (
    PAIR_COLUMNS,
    Pair,
    get_arms,
    enrolled,
    with_linearized_likes,
    create_pairs_df,
    unit_metrics_with_attributes,
    with_smoothed_ctr,
    daily_unit_metrics,
    with_sides,
)
from pulsemill.periods import Days
from pulsemill.scratch import pin

CTR_VARIANTS = ("ctr", "smoothed_ctr", "bucket_ctr")
RATIO_METRICS = ("ctr", "linearized_likes")


def with_metrics(comparisons: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Explode each comparison into one row per ``metric``."""
    return comparisons.withColumn("metric", explode(lit(list(metrics))))


def ctr_variants(units: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return raw and smoothed CTR per unit and CTR per hash bucket, in long format by arm."""
    per_user = unpivot_metrics(
        with_smoothed_ctr(units), ["exp_group"], ["ctr", "smoothed_ctr"]
    )
    return per_user.unionByName(unpivot_metrics(buckets, ["exp_group"], ["bucket_ctr"]))


def compare_ctr_variants(variants: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Run Welch (``t``, ``t_p``) and Mann-Whitney (``u``, ``u_p``) tests on each CTR variant."""
    keys = [*PAIR_COLUMNS, "metric"]
    p_value = col("p_value")
    values = with_sides(variants, pairs)
    t_tests = welch_test(values, "value", keys).select(
        *keys, *SIZE_COLUMNS, "t", p_value.alias("t_p")
    )
    u_tests = mann_whitney_test(values, "value", keys).select(
        *keys, "u", p_value.alias("u_p")
    )
    comparisons = with_metrics(
        create_pairs_df(variants.sparkSession, pairs), CTR_VARIANTS
    )
    return fill_missing_comparisons(comparisons, t_tests.join(u_tests, keys, "left"))


def compare_linearized(linearized: DataFrame, comparisons: DataFrame) -> DataFrame:
    """Run Welch's test on user CTR and on linearized likes for each row of ``comparisons``."""
    by = comparisons.columns
    values = unpivot_metrics(linearized, [*by, "treated"], RATIO_METRICS)
    tests = welch_test(values, "value", [*by, "metric"]).select(
        *by, "metric", *WELCH_COLUMNS
    )
    return fill_missing_comparisons(with_metrics(comparisons, RATIO_METRICS), tests)


def compare_segments(feed: DataFrame, pair: Pair) -> DataFrame:
    """Run Welch's test on user CTR within each segment, without multiple-testing correction."""
    units = with_sides(
        unit_metrics_with_attributes(feed, pair).filter(col("ctr").isNotNull()), [pair]
    )
    return welch_test(explode_segments(units), "ctr", SEGMENT_COLUMNS).select(
        *SEGMENT_COLUMNS, *WELCH_COLUMNS
    )


def compare_cumulative_by_day(
    feed: DataFrame, days: Days, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test on linearized likes, using cumulative data through each ``through_date``."""
    keys = [*PAIR_COLUMNS, "through_date"]
    dates = array(*map(day, days.dates()))
    through_date = explode(sequence("event_date", day(days.last)))
    units = pin(
        daily_unit_metrics(feed.filter(days.covers()), get_arms(pairs))
        .repartition("exp_group", "user_id")
        .withColumn("through_date", through_date)
        .groupBy("exp_group", "user_id", "through_date")
        .agg(*sum_columns(["likes", "views"]))
        .drop("user_id")
    )
    tests = welch_test(
        with_linearized_likes(with_sides(units, pairs), keys), "linearized_likes", keys
    )
    comparisons = create_pairs_df(feed.sparkSession, pairs).withColumn(
        "through_date", explode(dates)
    )
    return fill_missing_comparisons(comparisons, tests.select(*keys, *WELCH_COLUMNS))


def message_guardrail(
    feed: DataFrame, messages: DataFrame, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test on the number of messages sent per unit, which is 0 for most units."""
    units = enrolled(feed, get_arms(pairs)).select("exp_group", "user_id").distinct()
    sender_counts = messages.filter(is_signed_in()).groupBy("user_id").count()
    unit_counts = units.join(sender_counts, "user_id", "left").fillna(0, ["count"])
    return _compare_arms(unit_counts, "count", pairs).select(
        *PAIR_COLUMNS, *WELCH_COLUMNS_WITH_MEANS
    )


def compare_before_after(
    feed: DataFrame, before: Days, after: Days, pairs: Sequence[Pair]
) -> DataFrame:
    """Run Welch's test on each unit's change in CTR, cancelling baseline differences between arms.

    The change is null unless the unit has views in both periods.
    """
    ctr_before, ctr_after = (
        try_divide(
            count_if(days.covers() & is_like()), count_if(days.covers() & is_view())
        )
        for days in (before, after)
    )
    changes = (
        enrolled(feed.filter(before.covers() | after.covers()), get_arms(pairs))
        .groupBy("exp_group", "user_id")
        .agg((ctr_after - ctr_before).alias("change"))
    )
    return _compare_arms(changes, "change", pairs).select(*PAIR_COLUMNS, *WELCH_COLUMNS)


def bootstrap_pairs(
    units: DataFrame,
    pairs: Sequence[Pair],
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return bootstrap replicates of each pair's pooled CTRs, null for an arm without views."""
    zero_rows = [(arm, 0, 0) for arm in get_arms(pairs)]
    # Zero-count placeholders leave the sums unchanged and ensure empty arms still get replicates.
    placeholders = create_literal_df(
        units.sparkSession, zero_rows, "exp_group INT, likes BIGINT, views BIGINT"
    )
    labelled_units = with_sides(
        units.select(placeholders.columns).unionByName(placeholders), pairs
    )
    return poisson_bootstrap(labelled_units, PAIR_COLUMNS, replicates, seed)


def sampling_pools(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return the units to subsample: those with a non-null CTR, labelled control or treatment."""
    return with_sides(units.filter(col("ctr").isNotNull()), pairs)


def metric_sensitivity(
    units: DataFrame,
    pairs: Sequence[Pair],
    replicates: int = SUBSAMPLE_REPLICATES,
    sample_size: int = SAMPLE_SIZE,
    seed: int = SEED,
) -> DataFrame:
    """Return the rejection rates of user CTR and linearized likes over subsamples of real users.

    Both metrics are tested on the same samples, which reduces sampling noise in the comparison.
    """
    pools = with_linearized_likes(sampling_pools(units, pairs))
    tests = subsample_tests(pools, RATIO_METRICS, pairs, replicates, sample_size, seed)
    pool_sizes = fill_missing_comparisons(
        create_pairs_df(units.sparkSession, pairs),
        count_units_per_side(pools, PAIR_COLUMNS),
    )
    keys = [*PAIR_COLUMNS, "metric"]
    comparisons = with_metrics(
        with_sample_size(pool_sizes, sample_size), RATIO_METRICS
    ).drop(*SIZE_COLUMNS)
    return comparisons.join(rejection_rate(tests, keys), keys, "left")


def _compare_arms(
    units: DataFrame, value_column: str, pairs: Sequence[Pair]
) -> DataFrame:
    tests = welch_test(with_sides(units, pairs), value_column, PAIR_COLUMNS)
    return fill_missing_comparisons(create_pairs_df(units.sparkSession, pairs), tests)
