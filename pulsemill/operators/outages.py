"""Outages (consecutive 15-minute buckets in which a log delivered no rows) and notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, struct, when

from pulsemill.functions.measures import total
from pulsemill.functions.times import QUARTER_HOUR, minute_label


def with_recovered_rows(buckets: DataFrame) -> DataFrame:
    """Return one row per outage, summing its buckets' ``late_rows`` as ``recovered_rows``.

    An outage's first bucket carries ``until``, the time it is known to have lasted to, and an
    ``ended`` flag. In the result, ``end_ts`` is exclusive, and null for an ongoing outage.
    """
    start_marker = when(col("until").isNotNull(), struct("ts", "until", "ended"))
    outage = col("outage")
    return (
        buckets.withColumn(
            "outage",
            F.max(start_marker).over(Window.partitionBy("service").orderBy("ts")),
        )
        .filter(col("ts") < outage.until)
        .withColumns(
            {"start_ts": outage.ts, "end_ts": when(outage.ended, outage.until)}
        )
        .groupBy("service", "start_ts", "end_ts")
        .agg(total("late_rows").alias("recovered_rows"))
    )


def build_outage_notifications(outages: DataFrame) -> DataFrame:
    """Build a notification per ``service`` and ``start_ts``, due when the first bucket ends."""
    start_label = minute_label(col("start_ts"))
    return outages.select(
        format_string("outage-%s/%s", "service", start_label).alias("message_key"),
        (col("start_ts") + QUARTER_HOUR).alias("ts"),
        format_string(
            "The %s log has delivered nothing since %s", "service", start_label
        ).alias("text"),
    )
