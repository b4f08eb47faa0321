"""Check streaming jobs against full-log SQL under incremental input, failures and restarts."""

import threading
import time
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from pulsemill.functions.times import HOUR, QUARTER_HOUR
from pulsemill.jobs.ingestion import EventStore, store_logs
from pulsemill.operators.detectors import filter_alerts
from pulsemill.operators.intraday import intraday_series
from pulsemill.periods import BucketRange
from pulsemill.plans import ingestion_sql, streams_sql
from pulsemill.plans.defaults import CLOSED_BUCKETS, NOW
from pulsemill.plans.shared_sql import bucket_metrics_cte
from pulsemill.sources.exports import FEED_FORMAT
from pulsemill.sources.schemas import (
    EXPERIMENT_PLANS,
    FEED,
    FEED_EXPORTS,
    MESSAGES,
    SCHEMAS,
)
from pulsemill.sources.warehouse import Warehouse
from pulsemill.streaming.alerts import watch_forecasts, watch_gaps, watch_quartiles
from pulsemill.streaming.experiments import monitor_experiments
from pulsemill.streaming.exports import follow_exports
from pulsemill.streaming.heartbeats import send_heartbeat
from pulsemill.streaming.metrics import (
    publish_closed_buckets,
    track_daily_kpis,
    track_intraday_metrics,
    track_user_activity,
)
from pulsemill.streaming.pace import Pace
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    feed_row,
    message_row,
    run_sql,
    stopped_at_write,
    to_sorted_tuples,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
NOON = at("2022-07-20 12:00")
MINUTE = timedelta(minutes=1)
CENTURY = timedelta(days=36_500)
# Each case holds a name, a tracking job, its reference SQL, and the number of the write to fail
# at, chosen to fall midway through the job's second micro-batch.
TRACKER_CASES = [
    (
        "intraday",
        track_intraday_metrics,
        f"WITH {bucket_metrics_cte('true')} FROM buckets",
        6,
    ),
    ("daily", track_daily_kpis, streams_sql.STREAM_DAILY_KPIS, 6),
    ("users", track_user_activity, streams_sql.STREAM_USER_ACTIVITY, 5),
]
# Arrival times at which each log is split into files. The boundaries fall inside buckets, and the
# two logs alternate in lagging behind each other.
ARRIVAL_BOUNDARIES = {
    FEED: ["2022-05-01", "2022-07-19 18:40", "2022-07-21 18:20", "2022-07-21 19:07"],
    MESSAGES: [
        "2022-05-01",
        "2022-07-13 00:10",
        "2022-07-21 18:50",
        "2022-07-21 19:07",
    ],
}


def write_in_arrival_order(source, tables, *parts):
    for name, boundaries in ARRIVAL_BOUNDARIES.items():
        for part in parts:
            start, end = at(boundaries[part]), at(boundaries[part + 1])
            tables.add(
                name, [r for r in source.rows(name) if start <= r["arrived_at"] < end]
            )


def write_out_of_order(source, tables, *parts):
    """Write the logs out of order, so late days fall between days already processed.

    Most user-days are kept within a single file per log.
    """
    for name in (FEED, MESSAGES):
        rows = source.rows(name)
        split_keys = [
            r["event_time"].day + (r["user_id"] or 0) + (r["age"] == 9) for r in rows
        ]
        for part in parts:
            tables.add(
                name, [row for row, key in zip(rows, split_keys) if key % 3 == part]
            )


def count_state_rows(spark, checkpoint: str, operator: int = 0) -> int:
    return (
        spark.read.format("statestore")
        .option("operatorId", operator)
        .load(checkpoint)
        .count()
    )


@pytest.mark.parametrize(
    ("job", "expected", "write"),
    [
        *(
            pytest.param(
                partial(job, keep_state=retention), expected, write, id=f"{name}-{mode}"
            )
            for name, job, expected, write in TRACKER_CASES
            for mode, retention in (("in-state", CENTURY), ("in-storage", HOUR))
        ),
        pytest.param(
            monitor_experiments, streams_sql.STREAM_EXPERIMENT_MONITOR, 4, id="plans"
        ),
    ],
)
def test_out_of_order_input_matches_sql_after_restart(
    awkward_tables, tables, out, job, expected, write
):
    tables.add(EXPERIMENT_PLANS, awkward_tables.rows(EXPERIMENT_PLANS))
    write_out_of_order(awkward_tables, tables, 0, 1)
    with stopped_at_write(write):
        job(tables.warehouse, out, pace=ONE_FILE_PER_BATCH)
    write_out_of_order(awkward_tables, tables, 2)
    assert_same_rows(
        job(tables.warehouse, out), run_sql(awkward_tables.folder, expected)
    )


def test_late_row_rewrites_only_affected_partitions(tables, out):
    days = ["2022-06-01", "2022-06-30", "2022-07-01", "2022-07-02"]
    tables.add(FEED, [feed_row(day, 1) for day in days] + [feed_row("2022-07-01", 2)])
    track_daily_kpis(tables.warehouse, out)
    files_before = list_data_files(f"{out}/daily_kpis")
    tables.add(FEED, [feed_row("2022-06-02", 2, arrived="2022-07-03")])
    kpis = to_sorted_tuples(track_daily_kpis(tables.warehouse, out))
    assert [row[2] for row in kpis] == [1, 2, 2, 2, 2]
    rewritten = {
        path.parent.name for path in list_data_files(f"{out}/daily_kpis") - files_before
    }
    assert rewritten == {"event_date=2022-06-02", "event_date=2022-06-30"}


def test_expired_periods_hold_no_state_but_count_late_rows(spark, tables, out):
    recent = BucketRange.closed_at(datetime.now()).latest
    for users in ([1, 2], [2, 3]):
        tables.add(
            FEED, [feed_row(ts, user) for ts in (NOON, recent) for user in users]
        )
        tables.add(MESSAGES, [message_row(ts, 1, 9) for ts in (NOON, recent)])
        metrics_df = track_intraday_metrics(tables.warehouse, out)
    counts = to_sorted_tuples(metrics_df, "ts", "feed_users", "views", "message_users")
    assert counts == [(NOON, 3, 4, 1), (recent, 3, 4, 1)]
    assert count_state_rows(spark, f"{out}/checkpoints/updates") == 4


def test_small_update_to_large_activity_table_writes_few_rows(tables, out):
    tables.add(FEED, [feed_row(NOON, user) for user in range(60_000)])
    track_user_activity(tables.warehouse, out)
    files_before = list_data_files(out)
    tables.add(FEED, [feed_row(NOON, user) for user in (1, 2, -3)])
    activity_df = track_user_activity(tables.warehouse, out)
    assert to_sorted_tuples(activity_df.groupBy("views").count()) == [
        (1, 59_999),
        (2, 2),
    ]
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(out) - files_before
        )
        <= 5
    )


def test_rejects_source_store_that_overwrites_partitions(tables, out):
    tables.add(FEED, [feed_row(NOON, 1)])
    store = store_logs(tables.warehouse, f"{out}/store")
    with pytest.raises(ValueError, match="would count them again"):
        track_daily_kpis(Warehouse(store.spark, store.folder), f"{out}/kpis")


def test_file_with_missing_column_fails_the_batch(tables, out):
    views_df = tables.warehouse.stream(FEED).filter("action = 'view'").select("user_id")
    tables.add(FEED, [feed_row(NOON, 1)], SCHEMAS[FEED].replace("action STRING,", ""))
    with pytest.raises(StreamingQueryException, match="action is missing"):
        Pace().run_updates(views_df, lambda batch_df, _: batch_df.collect(), out)


def test_new_experiment_plan_includes_historical_events(tables, out):
    tables.add(FEED, [feed_row(NOON, user, exp_group=user % 2) for user in range(5)])
    for plan_id in (1, 2):
        plan = {
            "control_group": 0,
            "treatment_group": 1,
            "start_date": date(2022, 7, plan_id),
        }
        tables.add(EXPERIMENT_PLANS, [{"plan_id": plan_id, **plan}])
        results_df = monitor_experiments(tables.warehouse, out)
    assert to_sorted_tuples(results_df, "plan_id", "n_control", "n_treatment") == [
        (1, 3, 2),
        (2, 3, 2),
    ]


def test_appends_buckets_once_and_quarantines_late_rows(
    spark, awkward_tables, tables, out
):
    write_in_arrival_order(awkward_tables, tables, 0, 1)
    initial_rows = to_sorted_tuples(
        publish_closed_buckets(tables.warehouse, out, pace=ONE_FILE_PER_BATCH)
    )
    write_in_arrival_order(awkward_tables, tables, 2)
    final_df = publish_closed_buckets(tables.warehouse, out, NOW)
    assert initial_rows and set(initial_rows) < set(to_sorted_tuples(final_df))
    assert_same_rows(
        final_df, run_sql(tables.folder, streams_sql.STREAM_CLOSED_BUCKETS)
    )
    late_sql = """
        FROM feed_actions
        WHERE arrived_at >= time_bucket(INTERVAL 15 MINUTE, event_time) + INTERVAL 75 MINUTE"""
    late_df = spark.read.parquet(f"{out}/too_late")
    expected = run_sql(tables.folder, late_sql)
    assert_same_rows(late_df.select(expected.column_names), expected)


def test_only_arrival_times_and_heartbeats_close_a_bucket(spark, tables, out):
    def publish_and_collect(now=None):
        return to_sorted_tuples(
            publish_closed_buckets(tables.warehouse, out, now), "ts", "views"
        )

    close_time = NOON + HOUR + QUARTER_HOUR
    epsilon = timedelta(microseconds=1)
    tables.add(
        FEED, [feed_row(NOON, 1), feed_row(NOON + timedelta(3), 2, arrived=NOON)]
    )
    assert publish_and_collect() == []
    tables.add(FEED, [feed_row(NOON, 3, arrived=close_time - epsilon)])
    assert publish_and_collect() == []
    assert publish_and_collect(close_time) == [(NOON, 2)]
    tables.add(FEED, [feed_row(NOON, 4, arrived=close_time)])
    assert publish_and_collect() == [(NOON, 2)]
    assert to_sorted_tuples(spark.read.parquet(f"{out}/too_late"), "user_id") == [(4,)]
    assert count_state_rows(spark, f"{out}/checkpoints/closed_buckets", operator=1) == 1


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [3, 2, 1, 0], [1, 3, 0, 2]], ids=str)
def test_rate_limited_backlog_loses_no_rows_in_any_file_order(
    spark, tables, out, order
):
    for step in order:
        ts = NOON + 2 * step * HOUR
        tables.add(FEED, [feed_row(ts, 1), feed_row(ts, 2, arrived=ts + 90 * MINUTE)])
    send_heartbeat(tables.warehouse, out, NOW)
    published_df = publish_closed_buckets(
        tables.warehouse, out, pace=ONE_FILE_PER_BATCH
    )
    assert to_sorted_tuples(published_df, "ts", "views") == [
        (NOON + 2 * n * HOUR, 1) for n in range(4)
    ]
    assert (
        to_sorted_tuples(spark.read.parquet(f"{out}/too_late"), "user_id") == [(2,)] * 4
    )
    closed_incrementally = len(list_data_files(f"{out}/closed_buckets")) > 1
    assert closed_incrementally == (order[-1] > 0)


@pytest.mark.parametrize("disorder", [timedelta(), 2 * HOUR], ids=str)
def test_out_of_order_file_is_counted_or_quarantined(spark, tables, out, disorder):
    publish = partial(
        publish_closed_buckets, tables.warehouse, out, pace=Pace(disorder=disorder)
    )
    tables.add(FEED, [feed_row(NOON, 1), feed_row(NOON + 2 * HOUR, 1)])
    publish()
    tables.add(FEED, [feed_row(NOON, 1)])
    if disorder:
        assert to_sorted_tuples(publish(NOW), "ts", "views")[0] == (NOON, 2)
    else:
        assert to_sorted_tuples(publish(NOW), "ts", "views")[0] == (NOON, 1)
        late_df = spark.read.parquet(f"{out}/too_late")
        assert to_sorted_tuples(late_df, "ts", "reason") == [(NOON, "landed_late")]


def test_running_stream_publishes_as_files_and_heartbeats_arrive(spark, tables, out):
    batch_config = Pace(every=timedelta(seconds=1))
    job_thread = threading.Thread(
        target=lambda: publish_closed_buckets(tables.warehouse, out, pace=batch_config)
    )
    job_thread.start()
    try:
        tables.add(FEED, [feed_row(NOON, 1)])
        send_heartbeat(tables.warehouse, out, NOON + 2 * HOUR)
        deadline = time.monotonic() + 120
        while not any(Path(out, "closed_buckets").glob("event_date=*/*.parquet")):
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert to_sorted_tuples(
        spark.read.parquet(f"{out}/closed_buckets"), "ts", "views"
    ) == [(NOON, 1)]


def test_gap_alerts_are_enqueued_exactly_once_across_restart(
    spark, awkward_tables, tables, out
):
    write_in_arrival_order(awkward_tables, tables, 1, 0)
    with stopped_at_write(4):
        watch_gaps(tables.warehouse, out, f"{out}/outbox", pace=ONE_FILE_PER_BATCH)
    write_in_arrival_order(awkward_tables, tables, 2)
    alerts_df = watch_gaps(tables.warehouse, out, f"{out}/outbox", NOW)
    assert_same_rows(
        alerts_df, run_sql(tables.folder, streams_sql.STREAM_THRESHOLD_ALERTS)
    )
    keys = sorted(
        (f"{metric}/{ts:%F %R}",)
        for metric, ts in to_sorted_tuples(alerts_df, "metric", "ts")
    )
    assert to_sorted_tuples(spark.read.parquet(f"{out}/outbox"), "message_key") == keys


def test_quartile_alerts_retain_history_across_restart(awkward_tables, tables, out):
    write_out_of_order(awkward_tables, tables, 0, 1, 2)
    with stopped_at_write(4):
        watch_quartiles(tables.warehouse, out, NOW, pace=ONE_FILE_PER_BATCH)
    alerts_df = watch_quartiles(tables.warehouse, out, NOW, pace=ONE_FILE_PER_BATCH)
    # Some input rows arrive after ``NOW`` and close later buckets that the reference SQL excludes.
    in_range_df = alerts_df.filter(col("ts") < str(CLOSED_BUCKETS.end))
    assert_same_rows(in_range_df, run_sql(tables.folder, streams_sql.STREAM_IQR_ALERTS))


def test_forecast_training_data_includes_late_rows(tables, out):
    """Detect a real drop to 2 views after two days in which 8 of 10 views arrived an hour late."""
    incident = at("2022-07-21 00:00")
    history = [incident - n * HOUR for n in range(48, 1, -1)]
    late_rows = [
        feed_row(ts, user, arrived=ts + HOUR) for ts in history for user in range(2, 10)
    ]
    tables.add(
        FEED,
        late_rows
        + [feed_row(ts, user) for ts in (*history, incident) for user in (0, 1)],
    )
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in (*history, incident)])
    alerts_df = watch_forecasts(
        tables.warehouse,
        out,
        f"{out}/outbox",
        NOW,
        since=history[30],
        min_training_points=47,
    )
    actual = to_sorted_tuples(alerts_df, "metric", "ts", "value", "training_points")
    assert actual == [("feed_users", incident, 2, 47), ("views", incident, 2, 47)]
    assert min(to_sorted_tuples(alerts_df, "yhat"))[0] > 8


@pytest.mark.parametrize(
    ("watch", "name", "open_readings"),
    [(watch_forecasts, "forecast_alerts", 3), (watch_gaps, "gap_alerts", 2)],
)
def test_alert_state_size_is_independent_of_user_count(
    spark, tables, out, watch, name, open_readings
):
    tables.add(FEED, [feed_row(NOON, user) for user in range(200)])
    watch(tables.warehouse, out, f"{out}/outbox")
    checkpoint = f"{out}/checkpoints/{name}"
    operator_ids = (int(folder.name) for folder in Path(checkpoint, "state").iterdir())
    assert (
        sum(count_state_rows(spark, checkpoint, operator) for operator in operator_ids)
        == open_readings
    )


def test_user_is_counted_once_from_earliest_reading(spark, tables, out):
    yesterday = NOON - timedelta(1)
    late_arrival = NOON - HOUR
    tables.add(FEED, [feed_row(yesterday, user) for user in (1, 2, None)])
    tables.add(MESSAGES, [message_row(yesterday, 1, 2)])
    watch_gaps(tables.warehouse, out, f"{out}/outbox", yesterday + HOUR)
    late_rows = [
        feed_row(yesterday, user, arrived=late_arrival) for user in (2, 3, 3, None)
    ]
    tables.add(
        FEED, [*late_rows, feed_row(NOON, 1), feed_row(NOON, 2, arrived=NOON + HOUR)]
    )
    tables.add(MESSAGES, [message_row(NOON, 5, 2)])
    alerts_df = watch_gaps(tables.warehouse, out, f"{out}/outbox", NOW)
    actual = to_sorted_tuples(alerts_df, "metric", "value", "day_ago_value")
    assert actual == [("feed_users", 1, 3), ("views", 1, 7)]
    quarantined_users = to_sorted_tuples(
        spark.read.parquet(f"{out}/too_late"), "user_id"
    )
    assert quarantined_users == [(None,), (2,), (2,), (3,), (3,)]


def test_deduplicates_redelivered_exports_across_batches(
    spark, awkward_tables, tables, out
):
    deliveries = awkward_tables.rows(FEED_EXPORTS)
    for part in (deliveries[:15], deliveries[10:30], deliveries[25:]):
        tables.add(FEED_EXPORTS, part)
    with stopped_at_write(6):
        follow_exports(tables.warehouse, out, FEED_FORMAT, ONE_FILE_PER_BATCH)
    ledger_df = follow_exports(tables.warehouse, out, FEED_FORMAT, ONE_FILE_PER_BATCH)
    assert_same_rows(
        ledger_df, run_sql(tables.folder, streams_sql.STREAM_EXPORT_INGEST)
    )
    store = EventStore(spark, out)
    expected_events = run_sql(tables.folder, ingestion_sql.FEED_EXPORT_INGEST)
    assert_same_rows(
        store.log(FEED).read().select(expected_events.column_names), expected_events
    )
    expected_quarantine = run_sql(tables.folder, ingestion_sql.EXPORT_QUARANTINE)
    assert_same_rows(store.quarantine(FEED_FORMAT).read(), expected_quarantine)


def test_streams_restore_session_conf_and_leave_no_active_queries(spark, tables, out):
    conf_before = spark.conf.getAll
    track_intraday_metrics(tables.warehouse, out)
    assert spark.conf.getAll == conf_before and not spark.streams.active
