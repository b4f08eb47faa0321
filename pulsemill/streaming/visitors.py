"""Exact distinct user counts for buckets with multiple snapshots, without per-user state.

The state store processes rows one at a time and would need a row per user, bucket and snapshot.
Snapshots are cumulative, however, so each batch only journals the first snapshot that includes each
user, and a regular batch aggregation counts the users when a snapshot closes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    struct,
    when,
)

from pulsemill.functions.measures import ctr, is_signed_in, total
from pulsemill.functions.times import EPOCH, epoch_seconds, seconds
from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE
from pulsemill.periods import collect_event_dates
from pulsemill.scratch import apply_join_hint, pin
from pulsemill.sources.journal import Journal

SNAPSHOT_INDEX = "reading"
# A bucket's ``ts`` in epoch seconds. Integer arithmetic is much cheaper than timestamp arithmetic.
BUCKET_START = "start"
_USER_COLUMN_BY_SERVICE = {FEED_SERVICE: "feed_users", MESSAGE_SERVICE: "message_users"}
# One column per service, holding the index of the first snapshot that includes the user, if any.
_VISITS_SCHEMA = ", ".join(
    [
        "event_date DATE, ts TIMESTAMP_NTZ, user_id BIGINT",
        *(f"{name} INT" for name in _USER_COLUMN_BY_SERVICE),
    ]
)


def with_bucket_start(df: DataFrame) -> DataFrame:
    """Add the ``start`` of each row's bucket, in epoch seconds."""
    return df.withColumn(BUCKET_START, epoch_seconds(col("ts")))


@dataclass(frozen=True)
class BucketUserTracker:
    """Tracks the users of each bucket ``ts`` across its snapshots, which are indexed from 0.

    The snapshot ``deadlines`` are epoch seconds derived from the bucket's ``start``, and must be
    non-decreasing.
    """

    path: str
    deadlines: Sequence[Column]

    def record(
        self,
        batch_df: DataFrame,
        batch_id: int,
        closed_until: datetime,
        row_filter: Column,
    ) -> DataFrame:
        """Journal a batch's users and return the rows matching ``row_filter``, in a single pass."""
        effective_arrival = greatest(
            epoch_seconds(col("arrived_at")), lit(seconds(closed_until - EPOCH))
        )
        on_time_flags = (col("reached") < deadline for deadline in self.deadlines)
        first_snapshot = coalesce(
            *(when(is_on_time, index) for index, is_on_time in enumerate(on_time_flags))
        )
        first_snapshot_aggs = [
            F.min(when(col("service") == name, first_snapshot)).alias(name)
            for name in _USER_COLUMN_BY_SERVICE
        ]
        matched_row = when(row_filter, struct(*batch_df.columns))
        events = with_bucket_start(batch_df).withColumns(
            {"reached": effective_arrival, "kept": matched_row}
        )
        aggregated = pin(
            events.groupBy("ts", "user_id", "kept").agg(
                count("*").alias("n"), *first_snapshot_aggs
            )
        )

        def filter_open_buckets(visits: DataFrame) -> DataFrame:
            is_open = self.deadlines[-1] > seconds(closed_until - EPOCH)
            return with_bucket_start(visits).filter(is_open).drop(BUCKET_START)

        users = aggregated.filter(is_signed_in()).dropna(
            how="all", subset=list(_USER_COLUMN_BY_SERVICE)
        )
        journal = Journal(
            batch_df.sparkSession,
            self.path,
            _VISITS_SCHEMA,
            filter_open_buckets,
            large=True,
        )
        journal.record(
            _with_event_date(users.select("ts", "user_id", *_USER_COLUMN_BY_SERVICE)),
            batch_id,
        )
        duplicate_index = explode(sequence(lit(1), "n"))
        return pin(
            aggregated.dropna(subset="kept")
            .select("kept", duplicate_index)
            .select("kept.*")
        )

    def counted(self, closed_snapshots: DataFrame, batch_id: int) -> DataFrame:
        """Add user counts and CTR to the snapshots closed by an already recorded batch."""
        journal = Journal(closed_snapshots.sparkSession, self.path, _VISITS_SCHEMA)
        buckets = apply_join_hint(
            closed_snapshots.select("ts"), closed_snapshots.count()
        )
        first_snapshot_counts = (
            journal.through(
                batch_id, collect_event_dates(_with_event_date(closed_snapshots))
            )
            .join(buckets, "ts", "left_semi")
            .groupBy("ts", "user_id")
            .agg(*(F.min(name).alias(name) for name in _USER_COLUMN_BY_SERVICE))
            .groupBy("ts", *_USER_COLUMN_BY_SERVICE)
            .count()
        )
        user_counts = [
            total("count", col(service) <= col(SNAPSHOT_INDEX)).alias(name)
            for service, name in _USER_COLUMN_BY_SERVICE.items()
        ]
        snapshots = (
            closed_snapshots.join(first_snapshot_counts, "ts", "left")
            .groupBy(closed_snapshots.columns)
            .agg(*user_counts)
        )
        return pin(_with_event_date(snapshots).withColumn("ctr", ctr()))


def _with_event_date(df: DataFrame) -> DataFrame:
    return df.withColumn("event_date", col("ts").cast("date"))
