"""Two-sample tests as aggregations, for any number of comparisons in one query plan.

Input rows have the comparison's key columns, ``treated`` and a value. Null values are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from pulsemill.functions.distributions import normal_p_value, student_t_p_value
from pulsemill.functions.measures import percent, total, sum_columns

SIZE_COLUMNS = ["n_control", "n_treatment"]
WELCH_COLUMNS = (*SIZE_COLUMNS, "effect", "t", "df", "p_value")
WELCH_COLUMNS_WITH_MEANS = (
    *SIZE_COLUMNS,
    "mean_control",
    "mean_treatment",
    "t",
    "df",
    "p_value",
)
SIGNIFICANCE_LEVEL = 0.05
TIE_DECIMALS = 12


def welch_test(
    observations: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Run Welch's two-sided t-test, also returning each side's size, mean and sample variance.

    ``effect`` is treatment minus control, while ``t`` has the sign of control minus treatment.
    ``t``, ``df`` and ``p_value`` are null if a side has under two values or both variances are zero.
    """
    return welch_from_moments(
        observations.groupBy(*by, "treated").agg(
            moments(value_column).alias("moments")
        ),
        by,
    )


def moments(value_column: str) -> Column:
    """Aggregate a column into a struct of count ``n``, ``mean`` and sample variance ``var``."""
    # Merging partial means leaves floating-point error in the variance of a constant column.
    is_constant = (count(value_column) > 1) & (
        F.min(value_column) == F.max(value_column)
    )
    variance = when(is_constant, 0.0).otherwise(var_samp(value_column))
    return struct(
        count(value_column).alias("n"),
        avg(value_column).alias("mean"),
        variance.alias("var"),
    )


def weighted_moments(
    frequencies: DataFrame, value_column: str, weight_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``moments`` per key of a small table, with ``weight_column`` as frequency weights."""
    value = col(value_column)
    weight = when(col(value_column).isNotNull(), col(weight_column))
    window, n = Window.partitionBy(*by), total(weight)
    mean = F.sum(weight * value).over(window) / F.sum(weight).over(window)
    sum_of_squares = F.sum(weight * (value - col("mean")) ** 2)
    variance = try_divide(
        when(F.min(value_column) == F.max(value_column), 0.0).otherwise(sum_of_squares),
        n - 1,
    )
    summary = struct(n.alias("n"), F.max("mean").alias("mean"), variance.alias("var"))
    return (
        frequencies.withColumn("mean", mean).groupBy(*by).agg(summary.alias("moments"))
    )


def welch_from_moments(side_moments: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``welch_test`` results from one row of ``moments`` per side of a comparison."""
    pivot_aggs = [
        F.max(when(col("treated") == treated, col("moments")[name])).alias(
            f"{name}_{side}"
        )
        for side, treated in (("control", False), ("treatment", True))
        for name in ("n", "mean", "var")
    ]
    comparisons = side_moments.groupBy(*by).agg(*pivot_aggs).fillna(0, SIZE_COLUMNS)
    n_control, n_treatment = map(col, SIZE_COLUMNS)
    se2_control = try_divide("var_control", n_control)
    se2_treatment = try_divide("var_treatment", n_treatment)
    se2_difference = se2_control + se2_treatment
    dof_denominator = try_divide(se2_control**2, n_control - 1) + try_divide(
        se2_treatment**2, n_treatment - 1
    )
    test_results = comparisons.withColumns(
        {
            "effect": col("mean_treatment") - col("mean_control"),
            "t": try_divide(
                col("mean_control") - col("mean_treatment"), sqrt(se2_difference)
            ),
            "df": try_divide(se2_difference**2, dof_denominator),
        }
    )
    return test_results.withColumn("p_value", student_t_p_value(col("t"), col("df")))


def mann_whitney_test(
    observations: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Run the two-sided Mann-Whitney test, using the normal approximation at every sample size.

    ``u`` counts the pairs in which control is greater, plus half of the tied pairs; values equal to
    twelve decimals are ties. The p-value has tie and continuity corrections. Both are null if a
    side is empty, and the p-value is also null if all values are tied.
    """
    rank_sums = _rank_sums(observations, value_column, by)
    n_control, n_treatment = (col(name).cast("double") for name in SIZE_COLUMNS)
    n_pairs = n_control * n_treatment
    n = n_control + n_treatment
    variance = n_pairs / 12 * (n + 1 - try_divide("tie_term", n * (n - 1)))
    z = try_divide(F.abs(col("wins") - n_pairs / 2) - 0.5, sqrt(variance))
    return rank_sums.select(
        *by,
        *SIZE_COLUMNS,
        when(n_pairs > 0, col("wins")).alias("u"),
        when((n_pairs > 0) & (col("levels") > 1), normal_p_value(z)).alias("p_value"),
    )


def fill_missing_comparisons(comparisons: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join results to comparisons, giving those with no units zero sizes and null statistics."""
    size_columns = [name for name in results.columns if name.startswith("n_")]
    return comparisons.join(results, comparisons.columns, "left").fillna(
        0, size_columns
    )


def rejection_rate(
    test_results: DataFrame, by: Sequence[str] = (), alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return ``rejection_pct``, the percentage of tests significant at ``alpha``.

    Tests with a null p-value count as not significant.
    """
    rejection_count = count_if(col("p_value") <= alpha)
    return test_results.groupBy(*by).agg(
        percent(rejection_count, count("*")).alias("rejection_pct")
    )


def _rank_sums(
    observations: DataFrame, value_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute control's U statistic (``wins``) and the tie term without a single-task sort.

    Ties are aggregated to one row per distinct value, and those rows are range-partitioned. A
    control value outranks the smaller treatment values in its own partition and all those in lower
    partitions, so each partition is ranked independently and only its totals are combined.
    """
    rounded_value = F.round(col(value_column).cast("double"), TIE_DECIMALS).alias(
        "level"
    )
    value_counts = (
        observations.filter(col(value_column).isNotNull())
        .groupBy(*by, rounded_value)
        .agg(
            count_if(~col("treated")).alias("n_control"),
            count_if(col("treated")).alias("n_treatment"),
        )
        .repartitionByRange(*by, "level")
        .withColumn("range", spark_partition_id())
    )
    n_control, n_treatment = (col(name).cast("double") for name in SIZE_COLUMNS)
    n_tied = n_control + n_treatment
    partition_totals = (
        value_counts.withColumn(
            "beaten", _cumulative_treatment_count([*by, "range"], "level")
        )
        .groupBy(*by, "range")
        .agg(
            *sum_columns(SIZE_COLUMNS),
            total(n_control * (col("beaten") + n_treatment / 2)).alias("wins"),
            total(n_tied**3 - n_tied).alias("tie_term"),
            count("*").alias("levels"),
        )
    )
    return (
        partition_totals.withColumn("beaten", _cumulative_treatment_count(by, "range"))
        .groupBy(*by)
        .agg(
            *sum_columns([*SIZE_COLUMNS, "tie_term", "levels"]),
            total(col("wins") + n_control * col("beaten")).alias("wins"),
        )
    )


def _cumulative_treatment_count(partition_by: Sequence[str], order_by: str) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("n_treatment").over(preceding_rows))
