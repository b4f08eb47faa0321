"""Close time buckets using a watermark on arrival time.

An event-time watermark is vulnerable to clock skew: a single device running three days ahead would
close three days of buckets. Arrival times are set by the collector, so they drive the watermark.
"""

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    struct,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from pulsemill.functions.times import (
    EPOCH,
    QUARTER_HOUR,
    bucket_start,
    to_zoned_timestamp,
    timestamp_literal,
    seconds,
)
from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE
from pulsemill.scratch import pin
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.sources.tables import create_empty_df
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.backlog import Backlog
from pulsemill.streaming.frontier import (
    WatermarkLog,
    get_quarantine_reason,
    quarantine_table,
)
from pulsemill.streaming.heartbeats import HeartbeatLog
from pulsemill.streaming.pace import Pace, get_checkpoint_path, foreach_batch_with_aqe
from pulsemill.streaming.visitors import (
    SNAPSHOT_INDEX,
    BucketUserTracker,
    with_bucket_start,
)

CLOSES_AT = "closes_at"
_ARRIVAL_COLUMN = "arrival"
_SERVICE_BY_LOG = {FEED: FEED_SERVICE, MESSAGES: MESSAGE_SERVICE}


class ArrivalClock:
    """A watermark that tracks the slowest log's latest arrival, or the latest heartbeat if later.

    Files present at startup may be in any order, since the watermark never passes an unread arrival
    among them. Later files should land in arrival order, within the ``pace.disorder`` tolerance.
    Rows that arrive after their bucket has closed are quarantined.
    """

    def __init__(self, warehouse: Warehouse, folder: str, pace: Pace, *log_names: str):
        self.spark = warehouse.spark
        self.folder = folder
        self.pace = pace
        self.names = log_names
        self.logs = pace.streams(warehouse, *log_names)
        self.backlog = Backlog(
            warehouse, log_names, f"{folder}/backlogs", pace.files_per_batch
        )
        self.heartbeats = HeartbeatLog(self.spark, folder)

    def in_time(self, rows: DataFrame, deadline: Column) -> DataFrame:
        """Return the rows that arrived before ``deadline``, which is added as ``closes_at``.

        An aggregation grouped by that column and passed to ``run`` emits each group and evicts its
        state once the watermark reaches the deadline.
        """
        return self._timed(
            _with_arrival(rows).withColumn(CLOSES_AT, to_zoned_timestamp(deadline))
        )

    def in_time_for_readings(
        self, rows: DataFrame, visitors: BucketUserTracker
    ) -> DataFrame:
        """Like ``in_time``, but emit each row once per snapshot deadline that it arrived before."""
        deadlines = array(*map(timestamp_seconds, visitors.deadlines))
        # The outer explode keeps the snapshot index nullable, so the state schema is the same with
        # or without heartbeats.
        snapshots = posexplode_outer(deadlines).alias(SNAPSHOT_INDEX, CLOSES_AT)
        return self._timed(
            _with_arrival(with_bucket_start(rows)).select("*", snapshots)
        )

    def run(
        self,
        name: str,
        aggregated_df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        now: datetime | None = None,
        grace: timedelta = timedelta(),
        visitors: BucketUserTracker | None = None,
    ) -> None:
        """Run the aggregation, passing each micro-batch's closed groups and ID to ``batch_handler``.

        A 15-minute bucket first closes ``grace`` after its end, and rows that miss that deadline go
        to the ``quarantine_table``. If ``now`` is given, all groups due by then are closed. If
        ``visitors`` is given, the groups are its snapshots and include distinct user counts.
        """
        checkpoint = get_checkpoint_path(self.folder, name)
        deadline = col("ts") + (QUARTER_HOUR + grace)
        sink = self._sink(checkpoint, aggregated_df, batch_handler, deadline, visitors)
        if self.backlog:
            self.pace.until_caught_up().run(self.spark, checkpoint, sink)
            heartbeat_table = self.heartbeats.table
            deferred_df = heartbeat_table.read().unionByName(
                self.backlog.clock_at_end()
            )
            heartbeat_table.append(
                deferred_df.agg(F.max("arrived_at").alias("arrived_at")).dropna()
            )
            self.backlog.mark_done()
        if now is not None:
            self.heartbeats.send(now)
        self.pace.run(self.spark, checkpoint, sink)

    def _sink(
        self,
        checkpoint: str,
        aggregated_df: DataFrame,
        batch_handler: Callable,
        deadline: Column,
        visitors: BucketUserTracker | None,
    ) -> DataStreamWriter:
        """Build a writer that processes closed groups and raw events in the same micro-batch."""
        watermark_log = WatermarkLog(self.spark, checkpoint)
        # Spark only resumes if the source count matches the checkpoint. These are never scanned.
        placeholder_sources = [log.select("arrived_at").limit(0) for log in self.logs]
        branches = [
            aggregated_df.select(struct("*").alias("closed")),
            *self._events(),
            *placeholder_sources,
        ]
        combined_df = reduce(_union_by_name, branches)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = quarantine_table(batch_df.sparkSession, self.folder)
            closed_until = watermark_log.before(batch_id)
            flagged_df = batch_df.withColumn(
                "reason", get_quarantine_reason(deadline, closed_until)
            )
            is_closed_or_quarantined = (
                col("closed").isNotNull() | col("reason").isNotNull()
            )
            if visitors:
                output_df = visitors.record(
                    flagged_df, batch_id, closed_until, is_closed_or_quarantined
                )
            else:
                output_df = pin(flagged_df.filter(is_closed_or_quarantined))
            audit_columns = {
                "closed_until": timestamp_literal(closed_until),
                "batch_id": lit(batch_id),
            }
            quarantined_df = output_df.dropna(subset="reason").withColumns(
                audit_columns
            )
            table.replace_partitions(
                _union_by_name(
                    create_empty_df(table.spark, table.schema), quarantined_df
                )
            )
            closed_df = output_df.dropna(subset="closed").select("closed.*")
            batch_handler(
                visitors.counted(closed_df, batch_id) if visitors else closed_df,
                batch_id,
            )

        return foreach_batch_with_aqe(combined_df, process_batch)

    def _events(self) -> Iterator[DataFrame]:
        """Yield each log with ``service`` and ``ts``, unioned with heartbeats where both are null.

        Spark's global watermark is the minimum over all branches of a query, including those that
        bypass the aggregation. These branches are watermarked on arrival time, so they cap it at
        the arrival clock without another scan of the logs.
        """
        unread_bounds = self.backlog.first_unread_arrivals()
        for name, log, first_unread in zip(self.names, self.logs, unread_bounds):
            watermark_time = least(
                to_zoned_timestamp(col("arrived_at")), to_zoned_timestamp(first_unread)
            )
            extra_columns = {
                "service": lit(_SERVICE_BY_LOG[name]),
                CLOSES_AT: watermark_time,
            }
            yield self._watermarked(_with_bucket(log).withColumns(extra_columns)).drop(
                CLOSES_AT
            )

    def _timed(self, rows: DataFrame) -> DataFrame:
        return (
            self._watermarked(rows)
            .filter(col(_ARRIVAL_COLUMN) < col(CLOSES_AT))
            .drop(_ARRIVAL_COLUMN)
        )

    def _watermarked(self, rows: DataFrame) -> DataFrame:
        """Union the rows with the heartbeats and apply a watermark on ``closes_at``."""
        heartbeats_df = _with_arrival(self._beats).withColumn(
            CLOSES_AT, col(_ARRIVAL_COLUMN)
        )
        delay = f"{seconds(self.pace.disorder)} seconds"
        return (
            _union_by_name(rows, heartbeats_df)
            .withWatermark(CLOSES_AT, delay)
            .select(rows.columns)
        )

    @cached_property
    def _beats(self) -> DataFrame:
        """Return the heartbeat stream, deferring existing heartbeats until any backlog is processed.

        They would otherwise advance the watermark past unread backlog files.
        """
        heartbeats_df = self.heartbeats.stream()
        if not self.backlog:
            return heartbeats_df
        existing_files = [
            file.rpartition("/")[2]
            for file in self.heartbeats.table.read().inputFiles()
        ]
        return heartbeats_df.filter(
            ~col("_metadata.file_name").isin(existing_files)
        ).select("arrived_at")


def _with_arrival(rows: DataFrame) -> DataFrame:
    return rows.withColumn(_ARRIVAL_COLUMN, to_zoned_timestamp(col("arrived_at")))


def _with_bucket(rows: DataFrame) -> DataFrame:
    """Add the bucket start as ``ts``, preserving rows with a null event time.

    A time window would drop those rows, but their arrival times must still advance the watermark.
    """
    filled_event_time = coalesce("event_time", timestamp_literal(EPOCH))
    flagged_df = rows.withColumns(
        {"has_time": isnotnull("event_time"), "event_time": filled_event_time}
    )
    return flagged_df.withColumn("ts", when(col("has_time"), bucket_start())).drop(
        "has_time"
    )


def _union_by_name(rows: DataFrame, others: DataFrame) -> DataFrame:
    return rows.unionByName(others, allowMissingColumns=True)
