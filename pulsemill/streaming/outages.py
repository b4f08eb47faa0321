"""Real-time alerts for logs that stop delivering data, which the metric detectors cannot detect."""

import time
from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.streaming.state import GroupStateTimeout

from pulsemill.functions.measures import sum_columns
from pulsemill.functions.times import (
    EPOCH,
    QUARTER_HOUR,
    bucket_start,
    epoch_seconds,
    from_epoch_seconds,
    seconds,
)
from pulsemill.operators.events import FEED_SERVICE, MESSAGE_SERVICE, event_counts
from pulsemill.operators.outages import build_outage_notifications, with_recovered_rows
from pulsemill.scratch import pin
from pulsemill.sources.journal import JournalHead, Journal
from pulsemill.sources.outbox import ALERTS_CHANNEL, Outbox
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.backlog import needs_multiple_batches
from pulsemill.streaming.heartbeats import HeartbeatLog
from pulsemill.streaming.pace import (
    CATCH_UP,
    Pace,
    get_checkpoint_path,
    foreach_batch_with_aqe,
)
from pulsemill.streaming.silence import OUTPUT_SCHEMA, STATE_SCHEMA, OutageDetector

_BUCKETS_SCHEMA = "service STRING, ts TIMESTAMP_NTZ, late_rows BIGINT, until TIMESTAMP_NTZ, ended BOOLEAN"
_DELIVERIES_SCHEMA = "service STRING, at BIGINT, prompt_rows BIGINT, late_rows BIGINT"
_COUNT_COLUMNS = ["prompt_rows", "late_rows"]


def watch_outages(
    warehouse: Warehouse,
    folder: str,
    outbox: str,
    since: datetime,
    now: datetime | None = None,
    channel: str = ALERTS_CHANNEL,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Queue one notification per log outage as soon as it starts, and return all outages so far.

    A log is down for a 15-minute bucket unless at least one row has both its event time and its
    arrival time in that bucket. Late rows count as ``recovered_rows`` and never retract an outage.

    After the available files are read, buckets are evaluated from ``since`` up to ``now`` (the wall
    clock by default) minus ``pace.disorder``. In a long-running stream, time advances from there,
    and a processing-time timeout evaluates each bucket even if no files land. A batch writes only
    its changes and does not read earlier results.
    """
    spark = warehouse.spark
    now = now or datetime.now()
    clock_offset = seconds(now - EPOCH) - int(time.time())
    heartbeats = HeartbeatLog(spark, folder)
    journal = _bucket_journal(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        time_columns = {
            "ts": from_epoch_seconds("at"),
            "until": from_epoch_seconds("until"),
        }
        updates = pin(batch_df.withColumns(time_columns))
        new_outages = updates.where("new").withColumnRenamed("ts", "start_ts")
        if not new_outages.isEmpty():
            Outbox(batch_df.sparkSession, outbox).queue(
                build_outage_notifications(new_outages), channel
            )
        journal.record(_merge_buckets(updates), batch_id)
        journal.publish(JournalHead(batch_id))

    def run_query(pace: Pace) -> None:
        is_live = pace.every is not None
        detector_args = (
            seconds(since - EPOCH),
            seconds(pace.disorder),
            clock_offset if is_live else None,
        )
        by_service = _build_liveness_stream(warehouse, heartbeats, pace).groupBy(
            "service"
        )
        timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
        update_state = OutageDetector(*detector_args).update
        updates = by_service.applyInPandasWithState(
            update_state, OUTPUT_SCHEMA, STATE_SCHEMA, "update", timeout_conf
        )
        pace.run(
            spark,
            get_checkpoint_path(folder, "outages"),
            foreach_batch_with_aqe(updates, process_batch, "update"),
            is_live,
        )

    if needs_multiple_batches(warehouse, (FEED, MESSAGES), pace.files_per_batch):
        run_query(pace.until_caught_up())
    heartbeats.send(now)
    # From here on, each batch reads all available files, so no bucket is evaluated ahead of its data.
    run_query(replace(pace, files_per_batch=None))
    return outage_table(spark, folder)


def outage_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the outages that ``watch_outages`` has recorded in ``folder`` so far."""
    return with_recovered_rows(_bucket_journal(spark, folder).read())


def _bucket_journal(spark: SparkSession, folder: str) -> Journal:
    return Journal(spark, f"{folder}/buckets", _BUCKETS_SCHEMA, _merge_buckets)


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    latest_values = [F.max(name).alias(name) for name in ("until", "ended")]
    return buckets.groupBy("service", "ts").agg(
        *sum_columns(["late_rows"]), *latest_values
    )


def _build_liveness_stream(
    warehouse: Warehouse, heartbeats: HeartbeatLog, pace: Pace
) -> DataFrame:
    """Return a stream of heartbeats and per-bucket on-time and late row counts for each service."""
    arrived_at, ts = col("arrived_at"), col("ts")
    is_late = arrived_at >= ts + QUARTER_HOUR
    events = event_counts(*pace.streams(warehouse, FEED, MESSAGES)).withColumn(
        "ts", bucket_start()
    )
    flags = (flag.cast("bigint") for flag in ((arrived_at >= ts) & ~is_late, is_late))
    flagged_events = events.select("service", epoch_seconds(ts), *flags).toDF(
        "service", "at", *_COUNT_COLUMNS
    )
    deliveries = flagged_events.mapInArrow(_sum_within_partition, _DELIVERIES_SCHEMA)
    heartbeat_rows = heartbeats.stream().select(
        explode(lit([FEED_SERVICE, MESSAGE_SERVICE])).alias("service"),
        epoch_seconds(arrived_at).alias("at"),
        *(lit(0).alias(name) for name in _COUNT_COLUMNS),
        lit(True).alias("heartbeat"),
    )
    return deliveries.withColumn("heartbeat", lit(False)).unionByName(heartbeat_rows)


def _sum_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the counts within a partition, since all rows shuffle to only two keys.

    This uses Arrow because Spark does not allow a streaming aggregation before keyed state.
    """

    def sum_counts(table: pa.Table) -> pa.Table:
        groups = table.group_by(["service", "at"], use_threads=False)
        return groups.aggregate([(n, "sum") for n in _COUNT_COLUMNS]).rename_columns(
            table.column_names
        )

    if partial_sums := [sum_counts(pa.table(batch)) for batch in batches]:
        yield from sum_counts(pa.concat_tables(partial_sums)).to_batches()
