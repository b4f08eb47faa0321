"""Experiment units, their assignment to control or treatment, and per-user test metrics.

A unit is a user within an arm; a user seen in two arms counts as two units. A comparison is
identified by any set of key columns, and the boolean ``treated`` distinguishes its two sides.
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    least,
    lit,
    stack,
    try_divide,
    var_samp,
    when,
)

from pulsemill.functions.hashing import hash_bucket
from pulsemill.functions.measures import (
    PROFILE_COLUMNS,
    action_counts,
    ctr,
    latest_profile,
    pooled_ctr,
    is_signed_in,
    total,
    sum_columns,
)
from pulsemill.operators.shapes import create_literal_df
from pulsemill.scratch import broadcast_if_small

PAIR_COLUMNS = ("control_group", "treatment_group")
SMOOTHING_STRENGTH = 5
HASH_BUCKETS = 50
BUCKET_QUANTILE = 0.9


class Pair(NamedTuple):
    """The two arms of a comparison."""

    control: int
    treatment: int

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a string such as ``1v2``."""
        control, treatment = text.split("v")
        return cls(int(control), int(treatment))

    def __str__(self) -> str:
        return f"{self.control}v{self.treatment}"


def get_arms(pairs: Sequence[Pair]) -> list[int]:
    """Return the distinct arms in ``pairs``, sorted."""
    return sorted({arm for pair in pairs for arm in pair})


def create_pairs_df(spark: SparkSession, pairs: Sequence[Pair]) -> DataFrame:
    """Create a DataFrame of the distinct pairs as ``control_group`` and ``treatment_group``."""
    return create_literal_df(
        spark, sorted(set(pairs)), "control_group INT, treatment_group INT"
    )


def explode_sides(comparisons: DataFrame) -> DataFrame:
    """Explode each comparison into one row per side, adding ``treated`` and ``exp_group``."""
    sides = stack(lit(2), lit(False), "control_group", lit(True), "treatment_group")
    return comparisons.select("*", sides.alias("treated", "exp_group"))


def with_sides(units: DataFrame, pairs: Sequence[Pair]) -> DataFrame:
    """Return one row per unit and matching pair side, adding the pair columns and ``treated``."""
    stack_args = [
        lit(value)
        for pair in sorted(set(pairs))
        for side in ((*pair, False, pair.control), (*pair, True, pair.treatment))
        for value in side
    ]
    candidates = stack(lit(2 * len(set(pairs))), *stack_args).alias(
        *PAIR_COLUMNS, "treated", "arm"
    )
    return (
        units.select("*", candidates).filter(col("arm") == col("exp_group")).drop("arm")
    )


def enrolled(feed: DataFrame, arms: Collection[int] | None = None) -> DataFrame:
    """Filter the feed to signed-in users in the given arms, or in any arm by default."""
    arm = col("exp_group")
    return feed.filter(
        is_signed_in() & (arm.isNotNull() if arms is None else arm.isin(*arms))
    )


def unit_metrics(feed: DataFrame, arms: Collection[int] | None = None) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per unit. CTR is null without views and can exceed 1."""
    units = enrolled(feed, arms).groupBy("exp_group", "user_id").agg(*action_counts())
    return units.withColumn("ctr", ctr())


def daily_unit_metrics(
    feed: DataFrame, arms: Collection[int] | None = None
) -> DataFrame:
    """Compute ``likes`` and ``views`` per unit and day, which can be summed over any date range."""
    return (
        enrolled(feed, arms)
        .groupBy("exp_group", "user_id", "event_date")
        .agg(*action_counts())
    )


def unit_metrics_with_attributes(
    feed: DataFrame, arms: Collection[int] | None = None
) -> DataFrame:
    """Compute ``unit_metrics`` with the profile attributes from each unit's latest event."""
    profiles = (
        enrolled(feed, arms)
        .groupBy("exp_group", "user_id", *PROFILE_COLUMNS)
        .agg(*action_counts(), F.max("event_time").alias("event_time"))
    )
    units = profiles.groupBy("user_id", "exp_group").agg(
        *sum_columns(["likes", "views"]), latest_profile().alias("profile")
    )
    attributes = [f"profile.{name}" for name in PROFILE_COLUMNS]
    return units.select(
        "exp_group", "user_id", "likes", "views", ctr().alias("ctr"), *attributes
    )


def filter_binomial_units(units: DataFrame) -> DataFrame:
    """Keep valid binomial observations: units with at least one view and no more likes than views."""
    return units.filter((col("views") > 0) & (col("likes") <= col("views")))


def arm_summary(units: DataFrame) -> DataFrame:
    """Summarize each arm's size, totals, pooled CTR, and the mean and variance of user CTR."""
    return units.groupBy("exp_group").agg(
        count("*").alias("users"),
        count("ctr").alias("users_with_ctr"),
        *sum_columns(["likes", "views"]),
        pooled_ctr().alias("pooled_ctr"),
        avg("ctr").alias("mean_ctr"),
        var_samp("ctr").alias("var_ctr"),
    )


def with_smoothed_ctr(
    units: DataFrame, strength: float = SMOOTHING_STRENGTH
) -> DataFrame:
    """Add ``smoothed_ctr``: CTR shrunk towards the unit's ``arm_ctr`` by ``strength`` pseudo-views.

    Users with few views get the most shrinkage. ``units`` is read twice, so materialize it with
    ``pin`` first.
    """
    arm_rates = units.groupBy("exp_group").agg(pooled_ctr().alias("arm_ctr"))
    smoothed_ctr = try_divide(
        col("likes") + strength * col("arm_ctr"), col("views") + strength
    )
    return units.join(broadcast_if_small(arm_rates), "exp_group").withColumn(
        "smoothed_ctr", smoothed_ctr
    )


def with_linearized_likes(
    units_by_side: DataFrame, by: Sequence[str] = PAIR_COLUMNS
) -> DataFrame:
    """Add ``linearized_likes``: likes minus those expected at the comparison's ``control_ctr``.

    Its mean tracks pooled CTR, but it is a per-user value suitable for a t-test. ``units_by_side``
    is read twice, so materialize the units with ``pin`` first.
    """
    control_rates = units_by_side.groupBy(*by).agg(
        pooled_ctr(~col("treated")).alias("control_ctr")
    )
    residual = col("likes") - col("control_ctr") * col("views")
    return units_by_side.join(broadcast_if_small(control_rates), list(by)).withColumn(
        "linearized_likes", residual
    )


def bucket_metrics(
    units: DataFrame, num_buckets: int = HASH_BUCKETS, quantile: float = BUCKET_QUANTILE
) -> DataFrame:
    """Compute ``users``, pooled ``bucket_ctr`` and ``ctr_quantile`` per arm and user hash bucket.

    Buckets come from a stable hash of the user id. The quantile is the value at zero-based index
    floor(quantile * n) among a bucket's n sorted CTRs. It is found with a cumulative count over the
    distinct CTR values, which are far fewer than the users.
    """
    bucket_key = ["exp_group", "bucket"]
    ctr_counts = (
        units.withColumn("bucket", hash_bucket(col("user_id"), num_buckets))
        .groupBy(*bucket_key, "ctr")
        .agg(
            count("*").alias("users"),
            count("ctr").alias("n"),
            *sum_columns(["likes", "views"]),
        )
    )
    bucket_window = Window.partitionBy(*bucket_key)
    cumulative_counts = ctr_counts.withColumns(
        {
            "up_to": F.sum("n").over(bucket_window.orderBy("ctr")),
            "size": F.sum("n").over(bucket_window),
        }
    )
    bucket_size = col("size")
    quantile_index = least(
        floor(lit(quantile).cast("decimal(10, 9)") * bucket_size), bucket_size - 1
    )
    return cumulative_counts.groupBy(*bucket_key).agg(
        total("users").alias("users"),
        pooled_ctr().alias("bucket_ctr"),
        F.min(when(col("up_to") > quantile_index, col("ctr"))).alias("ctr_quantile"),
    )
