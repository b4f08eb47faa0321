"""Statistical tests for each comparison in the experiment plans table, using its arms and dates.

Every plan appears in the results, even if an arm never launched or its dates lie outside the log.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when
from pulsemill.functions.measures import ctr, sum_columns
from pulsemill.operators.comparisons import compare_linearized
from pulsemill.operators.resampling import (
    BOOTSTRAP_REPLICATES,
    SEED,
    percentile_interval,
    poisson_bootstrap,
    pooled_difference,
)
from pulsemill.operators.significance import (
    SIZE_COLUMNS,
    fill_missing_comparisons,
    mann_whitney_test,
)
from pulsemill.operators.units import (
    with_linearized_likes,
    explode_sides,
    daily_unit_metrics,
)
from pulsemill.periods import Days
from pulsemill.scratch import broadcast_if_small, pin

PLAN_KEY = ["plan_id"]


def get_plan_date_range(plans: DataFrame) -> Days:
    """Return the date range covering all plans, open-ended if any plan is still running."""
    end_date = when(count("end_date") == count("*"), F.max("end_date"))
    return Days(*plans.agg(F.min("start_date"), end_date).first())


def join_plan_sides(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Join batch or streaming rows to every plan side that matches their arm and event date."""
    sides = explode_sides(plans).select(
        *PLAN_KEY, "treated", "exp_group", "start_date", "end_date"
    )
    event_date = col("event_date")
    in_date_range = event_date.between(
        col("start_date"), coalesce("end_date", event_date)
    )
    return df.join(broadcast_if_small(sides), "exp_group").filter(in_date_range)


def plan_units(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute ``likes``, ``views`` and ``ctr`` per plan, side and user in one scan of the log.

    Daily metrics are repartitioned by user before the join fans them out to plans, so shuffle size
    does not grow with the number of plans.
    """
    daily_metrics = daily_unit_metrics(feed.filter(get_plan_date_range(plans).covers()))
    grouped = join_plan_sides(daily_metrics.repartition("user_id"), plans).groupBy(
        *PLAN_KEY, "treated", "user_id"
    )
    return grouped.agg(*sum_columns(["likes", "views"])).withColumn("ctr", ctr())


def planned_welch_tests(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Run Welch's t-test on user CTR and on linearized likes for each plan."""
    units = pin(plan_units(feed, plans).drop("user_id"))
    return compare_linearized(
        with_linearized_likes(units, PLAN_KEY), plans.select(PLAN_KEY)
    )


def planned_rank_tests(feed: DataFrame, plans: DataFrame) -> DataFrame:
    """Run the Mann-Whitney test on user CTR for each plan."""
    return fill_missing_comparisons(
        plans.select(PLAN_KEY),
        mann_whitney_test(plan_units(feed, plans), "ctr", PLAN_KEY),
    )


def planned_intervals(
    feed: DataFrame,
    plans: DataFrame,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = SEED,
) -> DataFrame:
    """Return each plan's pooled CTR ``difference`` and its 95% Poisson bootstrap interval."""
    units = pin(plan_units(feed, plans).drop("user_id", "ctr"))
    observed = pooled_difference(units, PLAN_KEY).select(*PLAN_KEY, "difference")
    intervals = percentile_interval(
        poisson_bootstrap(units, PLAN_KEY, replicates, seed), PLAN_KEY
    )
    return fill_missing_comparisons(
        plans.select(PLAN_KEY), observed.join(intervals, PLAN_KEY)
    )
