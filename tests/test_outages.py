import threading
import time
from datetime import timedelta
from functools import partial
from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from pulsemill.functions.times import HOUR, QUARTER_HOUR
from pulsemill.jobs.alerts import alert_on_latest
from pulsemill.plans.defaults import LOG_START_TIME, NOW
from pulsemill.plans.streams_sql import STREAM_OUTAGE_NOTICES
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.streaming.outages import watch_outages
from pulsemill.streaming.pace import Pace
from pulsemill.streaming.silence import ServiceState
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    feed_row,
    corrupt_file,
    message_row,
    run_sql,
    stopped_at_write,
    to_sorted_tuples,
)

NOON = at("2022-07-20 12:00")
BUCKET_STARTS = [NOON + n * QUARTER_HOUR for n in range(8)]


def test_open_outage_is_notified_once_and_never_retracted(spark, tables, out):
    run_monitor = partial(watch_outages, tables.warehouse, out, f"{out}/outbox", NOON)
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in BUCKET_STARTS])
    clock_skewed_row = feed_row(BUCKET_STARTS[2], 1, arrived=NOON)
    tables.add(FEED, [feed_row(NOON, None, None), clock_skewed_row])
    with stopped_at_write(4):
        run_monitor(BUCKET_STARTS[2])
    assert to_sorted_tuples(run_monitor(BUCKET_STARTS[3] + timedelta(minutes=7))) == [
        ("feed", BUCKET_STARTS[1], None, 0)
    ]

    late_rows = [feed_row(ts, 1, arrived=BUCKET_STARTS[4]) for ts in BUCKET_STARTS[:5]]
    tables.add(FEED, [*late_rows, feed_row(BUCKET_STARTS[1], 2)])
    assert to_sorted_tuples(run_monitor(BUCKET_STARTS[5])) == [
        ("feed", BUCKET_STARTS[1], BUCKET_STARTS[4], 3)
    ]
    queued = to_sorted_tuples(spark.read.parquet(f"{out}/outbox"), "message_key", "ts")
    assert queued == [("outage-feed/2022-07-20 12:15", BUCKET_STARTS[2])]


@given(
    st.lists(st.booleans(), min_size=1, max_size=30), st.lists(st.integers(0, 30 * 900))
)
def test_detected_outages_are_independent_of_evaluation_times(
    has_events, evaluation_times
):
    end = len(has_events) * 900
    state = ServiceState(0, None, []).hearing(
        [900 * n for n, is_up in enumerate(has_events) if is_up]
    )
    detected = {}
    for now in [*evaluation_times, end]:
        state, outages = state.judged(min(now, end))
        detected |= {outage.at: outage for outage in outages}
    status_runs = groupby(range(0, end, 900), lambda start: has_events[start // 900])
    outage_runs = [list(run) for is_up, run in status_runs if not is_up]
    assert list(detected.values()) == [
        (run[0], run[-1] + 900, run[-1] + 900 < end) for run in outage_runs
    ]
    assert state.heard == []


def test_out_of_order_backlog_is_fully_read_before_evaluation(
    spark, awkward_tables, tables, out
):
    for name in (FEED, MESSAGES):
        for part in range(2):
            tables.add(name, awkward_tables.rows(name)[part::2])
    run_monitor = partial(
        watch_outages, tables.warehouse, out, f"{out}/outbox", LOG_START_TIME, NOW
    )
    with stopped_at_write(4):
        run_monitor(pace=Pace(files_per_batch=1))
    outages = run_monitor(pace=Pace(files_per_batch=1))
    assert_same_rows(outages, run_sql(tables.folder, STREAM_OUTAGE_NOTICES))
    assert spark.read.parquet(f"{out}/outbox").count() == outages.count()


def test_incremental_run_does_not_read_history(spark, tables, out):
    event_times = [NOON - n * HOUR for n in range(1, 5_000)]
    tables.add(FEED, [feed_row(ts, 1) for ts in event_times])
    run_monitor = partial(
        watch_outages, tables.warehouse, out, f"{out}/outbox", event_times[-1]
    )
    assert run_monitor(NOON).count() == 5_000
    history_files = list_data_files(f"{out}/buckets/rows") | list_data_files(
        f"{out}/outbox"
    )
    for file in history_files:
        corrupt_file(file)
    run_monitor(NOON + QUARTER_HOUR)
    (new_file,) = list_data_files(f"{out}/buckets/rows") - history_files
    assert pq.read_metadata(new_file).num_rows == 2
    state_df = spark.read.format("statestore").load(f"{out}/checkpoints/outages")
    assert to_sorted_tuples(state_df.select("value.groupState.heard")) == [([],), ([],)]


def test_timer_detects_outage_without_new_data(spark, tables, out):
    tables.add(FEED, [feed_row(NOON, 1)])
    storage_args = tables.warehouse, out, f"{out}/outbox"
    time_args = NOON, BUCKET_STARTS[1] - timedelta(seconds=8)
    trigger_kwargs = {"pace": Pace(every=timedelta(seconds=1))}
    job = threading.Thread(
        target=watch_outages, args=(*storage_args, *time_args), kwargs=trigger_kwargs
    )
    job.start()
    try:
        deadline = time.monotonic() + 120
        while not Path(out, "outbox", "version=1").exists():
            assert job.is_alive() and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        job.join()
    queued = to_sorted_tuples(spark.read.parquet(f"{out}/outbox"), "message_key")
    assert queued == [("outage-messages/2022-07-20 12:00",)]
