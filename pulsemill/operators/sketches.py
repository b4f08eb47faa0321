"""Approximate metrics from mergeable sketches, which shuffle kilobytes instead of per-user rows."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    spark_partition_id,
    when,
    zeroifnull,
)

from pulsemill.operators.engagement import MONTH_DAYS
from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE, event_counts

# 2 ** 15 registers: at most 32 KiB per sketch, and a standard error of 0.6%.
SKETCH_PRECISION = 15
ROLLING_WINDOWS = {"dau": 1, "wau": 7, "mau": MONTH_DAYS}
QUANTILE_ACCURACY = 10_000
MERGE_GROUPS = 256


def daily_user_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of user ids per service and day."""
    sketch = hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch")
    return event_counts(feed, messages).groupBy("service", "event_date").agg(sketch)


def rolling_user_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate ``dau``, ``wau`` and ``mau`` per service and active day from daily sketches."""
    estimates = [
        _estimate_distinct_users(col("days_later") < days).alias(name)
        for name, days in ROLLING_WINDOWS.items()
    ]
    return _aggregate_rolling_windows(
        sketches, max(ROLLING_WINDOWS.values()), ["service"], estimates
    )


def audience_overlap_estimates(
    sketches: DataFrame, window_days: int = MONTH_DAYS
) -> DataFrame:
    """Estimate users of the feed, messenger, either and both in each active day's trailing window.

    The overlap is computed by inclusion-exclusion, so its error is relative to ``any_users``.
    """
    estimates = [
        _estimate_distinct_users(col("service") == FEED_SERVICE).alias("feed_users"),
        _estimate_distinct_users(col("service") == MESSAGE_SERVICE).alias(
            "message_users"
        ),
        _estimate_distinct_users(lit(True)).alias("any_users"),
    ]
    feed_users = col("feed_users")
    message_users = col("message_users")
    overlap = greatest(
        lit(0),
        least(feed_users + message_users - col("any_users"), feed_users, message_users),
    )
    return _aggregate_rolling_windows(sketches, window_days, [], estimates).withColumns(
        {"both_users": overlap, "feed_only_users": feed_users - overlap}
    )


def ctr_deciles(units: DataFrame) -> DataFrame:
    """Estimate the nine user CTR deciles per arm, each an observed value within 0.01% rank error."""
    quantiles = [decile / 10 for decile in range(1, 10)]
    arm_deciles = (
        units.filter(col("ctr").isNotNull())
        .groupBy("exp_group")
        .agg(
            count("*").alias("users"),
            percentile_approx("ctr", quantiles, QUANTILE_ACCURACY).alias("deciles"),
        )
    )
    return arm_deciles.select(
        "*", posexplode("deciles").alias("index", "ctr_quantile")
    ).select("exp_group", (col("index") + 1).alias("decile"), "users", "ctr_quantile")


def find_heavy_hitters(
    feed: DataFrame, messages: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find accounts with at least ``min_share`` of the rows as feed user, sender or receiver.

    A frequent-items sketch has a maximum error of 3.5 * rows / counters, here an eighth of
    ``min_share``. A threshold of three quarters of ``min_share`` therefore misses no heavy hitter
    and returns no account with under half of it. Partial sketches are merged in two stages to
    distribute the work.
    """
    role_dfs = [
        df.select(lit(role).alias("role"), col(column).alias("user_id")).dropna()
        for role, df, column in (
            ("feed", feed, "user_id"),
            ("sender", messages, "user_id"),
            ("receiver", messages, "receiver_id"),
        )
    ]
    max_items_tracked = lit(round(28 / min_share))
    top_k = lit(round(2 / min_share))
    partial_sketches = (
        reduce(DataFrame.unionByName, role_dfs)
        .withColumn("merge_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("role", "merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("user_id"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("rows"),
        )
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    top_k_by_role = partial_sketches.groupBy("role").agg(
        call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
        F.sum("rows").alias("role_rows"),
    )
    candidates = top_k_by_role.select(
        "role", inline("top").alias("user_id", "row_estimate"), "role_rows"
    )
    return candidates.filter(col("row_estimate") >= 0.75 * min_share * col("role_rows"))


def _estimate_distinct_users(condition: Column) -> Column:
    """Return an aggregate that estimates distinct users across sketches matching ``condition``."""
    return zeroifnull(
        hll_sketch_estimate(hll_union_agg(when(condition, col("sketch"))))
    )


def _aggregate_rolling_windows(
    sketches: DataFrame, window_days: int, by: list[str], estimates: list[Column]
) -> DataFrame:
    """Aggregate sketches over the trailing window of each day that has a sketch."""
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(*by, date_add("event_date", "days_later").alias("event_date"))
        .agg(bool_or(col("days_later") == 0).alias("active"), *estimates)
        .filter("active")
        .drop("active")
    )
