"""Streaming alerts: each 15-minute bucket is evaluated once, at its end, on the data received.

``now`` acts as a heartbeat: it closes buckets up to that time even if no later row has arrived.
Rows that arrive too late to be evaluated are written to the folder's ``quarantine_table``.
"""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when

from pulsemill.functions.measures import sum_columns
from pulsemill.functions.times import (
    DAY,
    QUARTER_HOUR,
    bucket_start,
    timestamp_literal,
    seconds,
)
from pulsemill.operators.detectors import (
    IQR_MULTIPLIER,
    THRESHOLD,
    filter_alerts,
    diff_exceeds,
    iqr_anomalies,
    relative_diff,
)
from pulsemill.operators.events import COUNT_COLUMNS, event_counts, feed_counts
from pulsemill.operators.forecast import INTERVAL, LOOKBACK_DAYS, one_step_anomalies
from pulsemill.operators.incidents import with_notices
from pulsemill.operators.intraday import METRICS, in_both_logs
from pulsemill.operators.shapes import unpivot_metrics
from pulsemill.periods import collect_event_dates
from pulsemill.scratch import pin
from pulsemill.sources.journal import Journal
from pulsemill.sources.outbox import ALERTS_CHANNEL, Outbox
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.sources.tables import Table
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.clock import CLOSES_AT, ArrivalClock
from pulsemill.streaming.pace import CATCH_UP, Pace
from pulsemill.streaming.visitors import SNAPSHOT_INDEX, BUCKET_START, BucketUserTracker

_GAP_ALERTS_SCHEMA = (
    "metric STRING, ts TIMESTAMP_NTZ, value DOUBLE, day_ago_value DOUBLE, diff DOUBLE"
)
_QUARTILE_ALERTS_SCHEMA = """
    os STRING, metric STRING, ts TIMESTAMP_NTZ, value BIGINT, q25 DOUBLE, q75 DOUBLE"""
_FORECAST_ALERTS_SCHEMA = """
    metric STRING, ts TIMESTAMP_NTZ, value DOUBLE, diff DOUBLE,
    yhat DOUBLE, yhat_lower DOUBLE, yhat_upper DOUBLE, error_pct DOUBLE, training_points BIGINT"""
# Recount each bucket at the start of these days after its event date. Very few rows arrive later.
_RECOUNT_DAYS = (1, 6)
# One daily cycle. A much higher minimum would suppress alerts on sparse logs, which skip buckets.
_BUCKETS_PER_DAY = DAY // QUARTER_HOUR


def watch_gaps(
    warehouse: Warehouse,
    folder: str,
    outbox: str,
    now: datetime | None = None,
    channel: str = ALERTS_CHANNEL,
    link: str | None = None,
    threshold: float = THRESHOLD,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Enqueue an alert when a metric's day-over-day difference exceeds ``threshold``.

    Each row feeds two evaluations, its own bucket's and the next day's (as the baseline), and counts
    in each if it arrives before that deadline. Late rows therefore correct the baseline but never
    trigger a re-evaluation, and state is retained for about a day. Returns all alerts so far.
    """
    table = Table(warehouse.spark, f"{folder}/gap_alerts", _GAP_ALERTS_SCHEMA)
    clock = ArrivalClock(warehouse, folder, pace, FEED, MESSAGES)
    is_baseline = col(SNAPSHOT_INDEX) == 1
    ts = col("ts")
    value = col("value")

    def detect_anomalies(closed_df: DataFrame, _batch_id: int) -> None:
        alerts_df = pin(
            unpivot_metrics(
                closed_df.filter(in_both_logs()), ["ts", SNAPSHOT_INDEX], METRICS
            )
            .withColumn("ts", when(is_baseline, ts + DAY).otherwise(ts))
            .groupBy("metric", "ts")
            .agg(
                F.max(when(~is_baseline, value)).alias("value"),
                F.max(when(is_baseline, value)).alias("day_ago_value"),
            )
            .withColumn("diff", relative_diff(value, col("day_ago_value")))
            .filter(diff_exceeds(threshold))
        )
        _enqueue_alerts(alerts_df, table, outbox, channel, link)

    bucket_end = col(BUCKET_START) + seconds(QUARTER_HOUR)
    _run_bucket_snapshots(
        clock,
        "gap_alerts",
        [bucket_end, bucket_end + seconds(DAY)],
        detect_anomalies,
        now,
    )
    return table.read()


def watch_quartiles(
    warehouse: Warehouse,
    folder: str,
    now: datetime | None = None,
    multiple: float = IQR_MULTIPLIER,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Record an alert when likes or views for an OS fall outside the previous day's IQR bounds.

    Only rows that arrived before their bucket ended are counted, including in the history, so that
    current and historical values are comparable. Returns all alerts so far.
    """
    table = Table(warehouse.spark, f"{folder}/quartile_alerts", _QUARTILE_ALERTS_SCHEMA)
    clock = ArrivalClock(warehouse, folder, pace, FEED)
    on_time_df = clock.in_time(
        feed_counts(*clock.logs).withColumn("ts", bucket_start()), _bucket_end()
    )
    group_keys = ["event_date", "os", "ts"]
    metrics = ["likes", "views"]
    metrics_df = unpivot_metrics(
        on_time_df.groupBy(CLOSES_AT, *group_keys).agg(*sum_columns(metrics)),
        group_keys,
        metrics,
        "bigint",
    )

    def detect_anomalies(closed_df: DataFrame, batch_id: int) -> None:
        series_df = _store_and_load_history(
            closed_df, f"{folder}/history", batch_id, lookback_days=2
        )
        if series_df is not None:
            alerts_df = filter_alerts(
                iqr_anomalies(series_df, multiple, ["os", "metric"])
            ).filter("due")
            table.append_missing(alerts_df, ["os", "metric", "ts"])

    clock.run("quartile_alerts", metrics_df, detect_anomalies, now)
    return table.read()


def watch_forecasts(
    warehouse: Warehouse,
    folder: str,
    outbox: str,
    now: datetime | None = None,
    since: datetime | None = None,
    channel: str = ALERTS_CHANNEL,
    link: str | None = None,
    interval: float = INTERVAL,
    min_training_points: int = _BUCKETS_PER_DAY,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Enqueue an alert when a metric falls outside its forecast's prediction interval.

    The forecast is refitted on the preceding two weeks. History is recounted to include late rows
    at the end of each day and again five days later. Each alert reports its ``training_points``,
    which must be at least ``min_training_points``. Buckets before ``since`` are used only as
    history. Returns all alerts so far.
    """
    table = Table(warehouse.spark, f"{folder}/forecast_alerts", _FORECAST_ALERTS_SCHEMA)
    clock = ArrivalClock(warehouse, folder, pace, FEED, MESSAGES)
    age_days = col("age_days")
    snapshot_ages = [0, *_RECOUNT_DAYS]
    bucket_end = col(BUCKET_START) + seconds(QUARTER_HOUR)
    day_start = col(BUCKET_START) - pmod(BUCKET_START, seconds(DAY))
    deadlines = [
        greatest(bucket_end, day_start + seconds(days * DAY)) for days in snapshot_ages
    ]
    should_score = (
        col("due")
        & (age_days == 0)
        & (col("ts") >= timestamp_literal(since or datetime.min))
    )

    def detect_anomalies(closed_df: DataFrame, batch_id: int) -> None:
        snapshots_df = closed_df.filter(in_both_logs()).withColumn(
            "age_days", lit(snapshot_ages)[col(SNAPSHOT_INDEX)]
        )
        metrics_df = unpivot_metrics(
            snapshots_df, ["event_date", "ts", "age_days"], METRICS
        )
        series_df = _store_and_load_history(
            metrics_df, f"{folder}/history", batch_id, LOOKBACK_DAYS
        )
        if series_df is not None:
            scored_df = one_step_anomalies(
                series_df.withColumn("held_out", should_score), interval
            )
            alerts_df = filter_alerts(scored_df).filter(
                col("training_points") >= min_training_points
            )
            _enqueue_alerts(pin(alerts_df), table, outbox, channel, link)

    _run_bucket_snapshots(clock, "forecast_alerts", deadlines, detect_anomalies, now)
    return table.read()


def _run_bucket_snapshots(
    clock: ArrivalClock,
    name: str,
    deadlines: Sequence[Column],
    batch_handler: Callable[[DataFrame, int], None],
    now: datetime | None,
) -> None:
    """Pass ``batch_handler`` a snapshot of each bucket's metrics at each ascending deadline."""
    counts_df = event_counts(*clock.logs).withColumn("ts", bucket_start())
    user_tracker = BucketUserTracker(f"{clock.folder}/visitors/{name}", deadlines)
    snapshot_groups = clock.in_time_for_readings(counts_df, user_tracker).groupBy(
        CLOSES_AT, "ts", SNAPSHOT_INDEX
    )
    clock.run(
        name,
        snapshot_groups.agg(*sum_columns(COUNT_COLUMNS)),
        batch_handler,
        now,
        visitors=user_tracker,
    )


def _bucket_end() -> Column:
    return col("ts") + QUARTER_HOUR


def _store_and_load_history(
    closed_df: DataFrame, path: str, batch_id: int, lookback_days: int
) -> DataFrame | None:
    """Store newly closed data points and return them, flagged ``due``, with the lookback history.

    Returns None if there are no new data points.
    """
    journal = Journal(closed_df.sparkSession, path, closed_df.schema.toDDL())
    journal.record(closed_df, batch_id)
    days = {
        day - timedelta(offset)
        for day in collect_event_dates(closed_df)
        for offset in range(lookback_days + 1)
    }
    if not days:
        return None
    history_df = journal.through(batch_id - 1, days).withColumn("due", lit(False))
    return history_df.unionByName(closed_df.withColumn("due", lit(True)))


def _enqueue_alerts(
    alerts_df: DataFrame, table: Table, outbox: str, channel: str, link: str | None
) -> None:
    if alerts_df.isEmpty():
        return
    table.append_missing(alerts_df, ["metric", "ts"])
    notifications_df = with_notices(alerts_df, link).withColumn("ts", _bucket_end())
    Outbox(table.spark, outbox).queue(notifications_df, channel)
