"""State retention that treats streaming state as a cache of stored data, so expiry loses no rows.

While a period is within its wall-clock retention, Spark's state tracks what has been seen in it.
Rows for older periods bypass the state, and their batch does the lookup in storage instead. The
watermark follows processing time, so out-of-order files never cause it to drop a row.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp

from pulsemill.functions.times import to_zoned_timestamp, timestamp_literal

FORGET_AT = "forget_at"
KEEP_STATE = timedelta(days=7)
# Tolerates the wall clock being set back.
_MARGIN = "1 hour"
_END_OF_TIME = datetime(9999, 1, 1)


@dataclass(frozen=True)
class StateRetention:
    """Retention policy under which a period's state expires ``keep`` after its ``end``."""

    end: Column
    keep: timedelta

    def holds(self) -> Column:
        """Return whether the period's state is still retained.

        In a stream, the current time is the batch timestamp, which stays the same on replay.
        """
        return to_zoned_timestamp(self.end + self.keep) > current_timestamp()

    def recent(self, rows: DataFrame, pulse: DataFrame | None = None) -> DataFrame:
        """Return the rows within retention, with ``forget_at`` and ``batch_time`` added.

        Include ``forget_at`` in the grouping key of the stateful aggregation. On their own, these
        rows evict a period's state only once a later period receives rows. If that may never
        happen, pass a stream as ``pulse``: any of its rows then evicts all expired state.
        """
        time_columns = {
            FORGET_AT: to_zoned_timestamp(self.end + self.keep),
            "batch_time": current_timestamp(),
        }
        retained = rows.filter(self.holds()).withColumns(time_columns)
        if pulse is None:
            return retained.withWatermark(FORGET_AT, _MARGIN)
        # The global watermark is the minimum of two branches. Far-future sentinel rows keep the
        # first from holding it back, so the second drives it with processing time. The marker rows
        # of both branches are filtered out before they reach the state.
        far_future = to_zoned_timestamp(timestamp_literal(_END_OF_TIME))
        with_sentinels = retained.unionByName(
            pulse.select(far_future.alias(FORGET_AT)), allowMissingColumns=True
        )
        clock_ticks = self.passing(pulse).select(FORGET_AT)
        combined = with_sentinels.withWatermark(FORGET_AT, _MARGIN).unionByName(
            clock_ticks, allowMissingColumns=True
        )
        return combined.filter(
            (col(FORGET_AT) > current_timestamp()) & (col(FORGET_AT) < far_future)
        )

    def passing(self, rows: DataFrame) -> DataFrame:
        """Return all rows as a stateless branch, which the query needs to drive its watermark."""
        return rows.withColumn(FORGET_AT, current_timestamp()).withWatermark(
            FORGET_AT, _MARGIN
        )
