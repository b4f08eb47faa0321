"""Metric tables that are updated incrementally from event streams.

The ``track_`` jobs count every row, regardless of lateness or file order. State is retained for
``keep_state`` after a period ends, and this setting must not change for a given folder. Rows that
arrive after expiry are deduplicated against the IDs stored for their event date.
"""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, stack, when

from pulsemill.functions.measures import ctr, percent, is_signed_in
from pulsemill.functions.times import DAY, HOUR, QUARTER_HOUR, bucket_start
from pulsemill.operators.activity import MEASURES, addressed
from pulsemill.operators.events import (
    COUNT_COLUMNS,
    FEED_SERVICE,
    event_counts,
    feed_counts,
)
from pulsemill.operators.intraday import USER_COUNTS, in_both_logs, aggregate_metrics
from pulsemill.periods import ALL_DATES, Days, collect_event_dates, event_date_filter
from pulsemill.scratch import pin
from pulsemill.sources.journal import JournalHead, Journal
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.sources.tables import DATE_PARTITION_COLUMNS, Table
from pulsemill.sources.versions import VersionedPartitionedTable
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.calendars import (
    add_up_days,
    build_bitmap_updates,
    compute_daily_deltas,
)
from pulsemill.streaming.clock import CLOSES_AT, ArrivalClock
from pulsemill.streaming.frontier import quarantine_table
from pulsemill.streaming.memory import KEEP_STATE, StateRetention
from pulsemill.streaming.pace import CATCH_UP, Pace
from pulsemill.streaming.tally import IncrementalAggregator

_FEED_BUCKETS_SCHEMA = """
    event_date DATE, ts TIMESTAMP_NTZ, feed_users BIGINT, likes BIGINT, views BIGINT, ctr DOUBLE"""
_BUCKETS_SCHEMA = f"{_FEED_BUCKETS_SCHEMA}, message_users BIGINT, messages_sent BIGINT"
_DAILY_METRICS_SCHEMA = """
    event_date DATE, dau BIGINT, mau BIGINT, likes BIGINT, views BIGINT,
    ctr DOUBLE, stickiness DOUBLE"""
_USER_ACTIVITY_SCHEMA = ", ".join(
    ["event_date DATE", *(f"{n} BIGINT" for n in ("user_id", *MEASURES))]
)
_USER_ACTIVITY_AGGREGATOR = IncrementalAggregator(
    ("event_date", "user_id"),
    ("views", "likes", "messages_received", "messages_sent"),
    ("users_received", "users_sent"),
)


def track_intraday_metrics(
    warehouse: Warehouse,
    folder: str,
    keep_state: timedelta = KEEP_STATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the six metrics per 15-minute bucket with rows in both logs, including the open one."""
    table = Table(
        warehouse.spark,
        f"{folder}/intraday_metrics",
        _BUCKETS_SCHEMA,
        DATE_PARTITION_COLUMNS,
    )
    aggregator = IncrementalAggregator(
        ("event_date", "ts"), COUNT_COLUMNS, tuple(USER_COUNTS)
    )
    streams = pace.streams(warehouse, FEED, MESSAGES)
    user_id_columns = {
        name: when(col(count_col) > 0, col("user_id"))
        for name, count_col in USER_COUNTS.items()
    }
    events = event_counts(*streams).withColumns(
        {"ts": bucket_start(), **user_id_columns}
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        deltas = aggregator.changes(updates, f"{folder}/ids", batch_id)
        buckets = _update_daily_totals(
            deltas, aggregator.add_up, f"{folder}/changes", batch_id
        )
        table.replace_partitions(
            buckets.filter(in_both_logs()).withColumn("ctr", ctr())
        )

    retention = StateRetention(col("ts") + QUARTER_HOUR, keep_state)
    pace.run_updates(aggregator.updates(events, retention), upsert, folder)
    return table.read().drop("event_date")


def track_daily_kpis(
    warehouse: Warehouse,
    folder: str,
    keep_state: timedelta = KEEP_STATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily feed users, CTR and exact 30-day stickiness, including the current day."""
    table = Table(
        warehouse.spark,
        f"{folder}/daily_kpis",
        _DAILY_METRICS_SCHEMA,
        DATE_PARTITION_COLUMNS,
    )
    counts = feed_counts(*pace.streams(warehouse, FEED))

    def upsert(updates: DataFrame, batch_id: int) -> None:
        deltas = compute_daily_deltas(updates, f"{folder}/calendars", batch_id)
        daily_totals = _update_daily_totals(
            deltas, add_up_days, f"{folder}/changes", batch_id
        )
        rates = {"ctr": ctr(), "stickiness": percent("dau", "mau")}
        table.replace_partitions(
            daily_totals.dropna(subset=["views"]).withColumns(rates)
        )

    pace.run_updates(build_bitmap_updates(counts, keep_state), upsert, folder)
    return table.read()


def track_user_activity(
    warehouse: Warehouse,
    folder: str,
    keep_state: timedelta = KEEP_STATE,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the six daily measures for each user who used the feed or sent or received a message.

    A batch writes only the user-days that it changes. Read them with ``user_activity_table``.
    """
    table = user_activity_table(warehouse.spark, folder)
    feed, messages = pace.streams(warehouse, FEED, MESSAGES)
    one, null = lit(1), lit(None)
    sender_and_receiver = stack(
        lit(2),
        *("user_id", one, "receiver_id", null, null),
        *("receiver_id", null, null, one, "user_id"),
    ).alias(
        "user_id", "messages_sent", "users_sent", "messages_received", "users_received"
    )
    events = feed_counts(feed.filter(is_signed_in())).unionByName(
        addressed(messages).select("event_date", sender_and_receiver),
        allowMissingColumns=True,
    )

    def upsert(updates: DataFrame, batch_id: int) -> None:
        table.record(
            _USER_ACTIVITY_AGGREGATOR.changes(updates, f"{folder}/contacts", batch_id),
            batch_id,
        )
        table.publish(JournalHead(batch_id))

    retention = StateRetention(
        col("event_date").cast("timestamp_ntz") + DAY, keep_state
    )
    pace.run_updates(
        _USER_ACTIVITY_AGGREGATOR.updates(events, retention), upsert, folder
    )
    return table.read()


def user_activity_table(spark: SparkSession, folder: str) -> Journal:
    """Return the table that ``track_user_activity`` maintains in ``folder``."""
    return Journal(
        spark,
        f"{folder}/user_activity",
        _USER_ACTIVITY_SCHEMA,
        _USER_ACTIVITY_AGGREGATOR.add_up,
        large=True,
    )


def publish_closed_buckets(
    warehouse: Warehouse,
    folder: str,
    now: datetime | None = None,
    grace: timedelta = HOUR,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Append the final feed metrics for each 15-minute bucket once, ``grace`` after it ends.

    Published rows never change. Rows that arrive later, or whose file lands later, go to the
    folder's ``quarantine_table``, which ``correct_closed_buckets`` uses for backfills.
    """
    table = Table(
        warehouse.spark,
        f"{folder}/closed_buckets",
        _FEED_BUCKETS_SCHEMA,
        DATE_PARTITION_COLUMNS,
    )
    clock = ArrivalClock(warehouse, folder, pace, FEED)
    events = feed_counts(*clock.logs).withColumn("ts", bucket_start())
    on_time_events = clock.in_time(events, col("ts") + (QUARTER_HOUR + grace))
    closed_buckets = aggregate_metrics(
        on_time_events, [CLOSES_AT, "event_date", "ts"]
    ).select(table.columns)

    def publish(buckets: DataFrame, _batch_id: int) -> None:
        table.append_missing(buckets, ["ts"])

    clock.run("closed_buckets", closed_buckets, publish, now, grace)
    return table.read().drop("event_date")


def correct_closed_buckets(
    warehouse: Warehouse, folder: str, days: Days = ALL_DATES
) -> DataFrame:
    """Recompute the 15-minute buckets that have quarantined feed rows from the source log.

    Results are written to ``corrected_buckets`` with a ``late_rows`` count, leaving the published
    buckets unchanged. Only dates with quarantined rows are read. Returns the corrected buckets.
    """
    spark = warehouse.spark
    schema = f"{_FEED_BUCKETS_SCHEMA}, late_rows BIGINT"
    table = VersionedPartitionedTable(spark, f"{folder}/corrected_buckets", schema)
    base_version = table.version()
    feed_filter = (col("service") == FEED_SERVICE) & days.covers()
    quarantined = quarantine_table(spark, folder).read().filter(feed_filter)
    late_counts = pin(
        quarantined.groupBy("event_date", "ts").agg(count("*").alias("late_rows"))
    )
    if affected_dates := collect_event_dates(late_counts):
        feed = warehouse.feed(Days(affected_dates[0], affected_dates[-1])).filter(
            event_date_filter(affected_dates)
        )
        recomputed = aggregate_metrics(
            feed_counts(feed).withColumn("ts", bucket_start()), ["ts"]
        )
        table.replace_days(late_counts.join(recomputed, "ts"), base_version)
    return table.read(affected_dates).drop("event_date")


def _update_daily_totals(
    deltas: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    path: str,
    batch_id: int,
) -> DataFrame:
    """Journal a batch's deltas (a few rows per day) and return the totals for the affected dates."""
    deltas = pin(deltas)
    journal = Journal(deltas.sparkSession, path, deltas.schema.toDDL(), aggregate)
    journal.record(deltas, batch_id)
    return aggregate(journal.through(batch_id, collect_event_dates(deltas)))
