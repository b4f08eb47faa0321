"""Equal-width histograms for a study's charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, lit, try_divide, zeroifnull

from pulsemill.scratch import broadcast_if_small

BINS = 15
# Prevents floating-point error from putting a value on a bin edge into the previous bin.
EDGE_TOLERANCE = 1e-9


def histogram(
    values: DataFrame,
    by: Sequence[str] = (),
    chart_keys: Sequence[str] = ("metric",),
    bins: int = BINS,
) -> DataFrame:
    """Return the ``count`` of non-null ``value`` rows per chart, group and non-empty ``bin``.

    Groups within a chart share one range, ``lo`` to ``hi``, so their bins align. The maximum value
    goes in the last bin. ``values`` is read twice, so materialize its source with ``pin`` first.
    """
    value = col("value")
    lo = col("lo")
    hi = col("hi")
    values = values.filter(value.isNotNull())
    ranges = values.groupBy(*chart_keys).agg(
        F.min(value).alias("lo"), F.max(value).alias("hi")
    )
    bin_index = zeroifnull(
        floor(try_divide(bins * (value - lo), hi - lo) + EDGE_TOLERANCE)
    )
    return (
        values.join(broadcast_if_small(ranges), list(chart_keys))
        .groupBy(
            *chart_keys, *by, least(bin_index, lit(bins - 1)).cast("int").alias("bin")
        )
        .agg(count("*").alias("count"), F.min(lo).alias("lo"), F.max(hi).alias("hi"))
    )
