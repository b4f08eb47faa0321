"""Test that each row is counted or quarantined, regardless of file arrival order or stream failures."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from pulsemill.functions.times import DAY, HOUR, QUARTER_HOUR
from pulsemill.sources.schemas import FEED, MESSAGES
from pulsemill.streaming.alerts import watch_forecasts, watch_gaps, watch_quartiles
from pulsemill.streaming.frontier import ARRIVED_LATE, LANDED_LATE, quarantine_table
from pulsemill.streaming.metrics import correct_closed_buckets, publish_closed_buckets
from tests.support import at, feed_row, message_row, stopped_at_write, to_sorted_tuples

NOON = at("2022-07-20 12:00")
LATER = NOON + 3 * HOUR


def published(warehouse, folder, _outbox):
    return publish_closed_buckets(warehouse, folder).selectExpr("ts", "views AS value")


def wrap_alert_job(job):
    return lambda *args: job(*args).filter("metric = 'views'").select("ts", "value")


# Streams that finalize buckets. Each returns (ts, value) rows that include anomalous 15-minute view counts.
STREAMS = {
    "buckets": published,
    "gaps": wrap_alert_job(watch_gaps),
    "quartiles": wrap_alert_job(
        lambda warehouse, folder, _outbox: watch_quartiles(warehouse, folder)
    ),
    "forecasts": wrap_alert_job(partial(watch_forecasts, min_training_points=2)),
}


@pytest.mark.parametrize(("name", "write"), zip(STREAMS, [2, 1, 2, 1]))
def test_rows_landing_after_bucket_closes_are_quarantined_once(
    spark, tables, out, name, write
):
    run_stream = partial(STREAMS[name], tables.warehouse, out, f"{out}/outbox")
    times = [NOON - DAY, NOON - DAY + HOUR, NOON, NOON, NOON, LATER]
    tables.add(FEED, [feed_row(ts, 0) for ts in times])
    tables.add(MESSAGES, [message_row(ts, 0, 1) for ts in times])
    run_stream()
    late_rows = [feed_row(NOON, user) for user in range(1, 6)]
    tables.add(FEED, [*late_rows, feed_row(NOON, 6, arrived=LATER), feed_row(LATER, 7)])
    with stopped_at_write(write):
        run_stream()
    assert (NOON, 3) in to_sorted_tuples(run_stream())
    assert to_sorted_tuples(
        quarantine_table(spark, out).read(), "user_id", "reason", "closed_until"
    ) == [
        *((user, LANDED_LATE, LATER) for user in range(1, 6)),
        (6, ARRIVED_LATE, LATER),
    ]


@pytest.mark.parametrize("seconds_short", [0, 1])
def test_row_at_watermark_boundary_is_either_counted_or_quarantined(
    spark, tables, out, seconds_short
):
    tables.add(FEED, [feed_row(NOON, 1)])
    close_time = NOON + QUARTER_HOUR + HOUR
    publish_closed_buckets(
        tables.warehouse, out, close_time - timedelta(seconds=seconds_short)
    )
    tables.add(FEED, [feed_row(NOON, 2)])
    views = to_sorted_tuples(
        publish_closed_buckets(tables.warehouse, out, LATER), "views"
    )
    assert views == [(1 + seconds_short,)]
    assert quarantine_table(spark, out).read().count() == 1 - seconds_short


def test_published_and_quarantined_counts_reconcile_with_source(
    spark, awkward_tables, tables, out
):
    for part, now in enumerate([None, None, at("2030-01-01")]):
        tables.add(FEED, awkward_tables.rows(FEED)[part::3])
        with stopped_at_write(1 + part % 2):
            publish_closed_buckets(tables.warehouse, out)
        buckets_df = publish_closed_buckets(tables.warehouse, out, now)
    quarantined_df = quarantine_table(spark, out).read().filter("action = 'view'")
    total_views = tables.warehouse.feed().filter("action = 'view'").count()
    assert (
        buckets_df.groupBy().sum("views").first()[0] + quarantined_df.count()
        == total_views
    )
    assert set(to_sorted_tuples(quarantined_df, "reason")) == {
        (ARRIVED_LATE,),
        (LANDED_LATE,),
    }

    corrected_df = correct_closed_buckets(tables.warehouse, out)
    final_views = dict(to_sorted_tuples(buckets_df, "ts", "views")) | dict(
        to_sorted_tuples(corrected_df, "ts", "views")
    )
    assert sum(final_views.values()) == total_views


def test_late_message_is_quarantined_with_all_columns(spark, tables, out):
    tables.add(MESSAGES, [message_row(NOON, 1, 2, arrived=LATER)])
    watch_gaps(tables.warehouse, out, f"{out}/outbox")
    (row,) = quarantine_table(spark, out).read().collect()
    assert (
        row.service == "messages"
        and tables.rows(MESSAGES)[0].items() <= row.asDict().items()
    )


@pytest.mark.parametrize("name", STREAMS)
def test_source_is_read_once_for_aggregation_and_once_for_sink(
    tables, out, monkeypatch, name
):
    batches, original_stop = [], StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: batches.extend(query.recentProgress) or original_stop(query),
    )
    tables.add(FEED, [feed_row(NOON, user) for user in range(10)])
    tables.add(MESSAGES, [message_row(NOON, 1, 2)])
    STREAMS[name](tables.warehouse, out, f"{out}/outbox")
    source_row_count = 11 if name in ("gaps", "forecasts") else 10
    assert sum(batch.numInputRows for batch in batches) == 2 * source_row_count


def test_null_timestamp_rows_are_dropped_but_arrival_times_advance_watermark(
    spark, tables, out
):
    times = [NOON - DAY, NOON, NOON]
    null_arrival_row = {**feed_row(NOON, 3), "arrived_at": None}
    tables.add(FEED, [*(feed_row(ts, None) for ts in times), null_arrival_row])
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in times])
    tables.add(FEED, [feed_row(None, 2, arrived=LATER)])
    tables.add(MESSAGES, [message_row(None, 1, 2, arrived=LATER)])
    assert to_sorted_tuples(
        STREAMS["gaps"](tables.warehouse, out, f"{out}/outbox")
    ) == [(NOON, 2)]
    assert quarantine_table(spark, out).read().isEmpty()


def test_stream_sources_stay_compatible_with_existing_checkpoints(tables, out):
    watch_gaps(tables.warehouse, out, f"{out}/outbox")
    offset_log_entry = Path(out, "checkpoints/gap_alerts/offsets/0").read_text()
    _version, _metadata, *offsets = offset_log_entry.splitlines()
    empty_heartbeat_indices = [
        index for index, offset in enumerate(offsets) if offset == "-"
    ]
    assert (len(offsets), empty_heartbeat_indices) == (9, [2, 4, 6])


def test_stream_started_without_heartbeat_can_resume_with_heartbeat(tables, out):
    times = [NOON - DAY, NOON, NOON]
    tables.add(FEED, [feed_row(ts, 1) for ts in times])
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in times])
    run_stream = partial(STREAMS["gaps"], tables.warehouse, out, f"{out}/outbox")
    assert to_sorted_tuples(run_stream()) == []
    assert to_sorted_tuples(run_stream(LATER)) == [(NOON, 2)]
