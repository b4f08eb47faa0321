from datetime import timedelta

import pytest

from pulsemill.functions.times import DAY, HOUR, QUARTER_HOUR
from pulsemill.jobs.alerts import alert_on_gaps, alert_on_latest
from pulsemill.operators.detectors import (
    iqr_anomalies,
    get_latest_points,
    threshold_anomalies,
)
from pulsemill.operators.intraday import intraday_metrics
from pulsemill.periods import BucketRange
from pulsemill.plans.defaults import NOW
from pulsemill.sources.schemas import FEED, MESSAGES, OUTBOX
from tests.support import (
    at,
    feed_row,
    frame,
    message_row,
    stopped_at_write,
    to_sorted_tuples,
)

SERIES_SCHEMA = "metric INT, ts TIMESTAMP_NTZ, value DOUBLE"
NOON = at("2022-07-21 12:00")


def test_relative_diff_is_symmetric_and_threshold_is_exclusive(spark):
    cases = [
        *(
            (100, 140, 2 / 7, 0),
            (100, 150, 1 / 3, 1),
            (150, 100, 1 / 3, 1),
            (100, 70, 0.3, 0),
        ),
        *((100, 0, 1, 1), (0, 0, None, 0), (None, 100, None, 0), (100, None, None, 0)),
    ]
    points = [(n, NOON - DAY, case[0]) for n, case in enumerate(cases)]
    points += [(n, NOON, case[1]) for n, case in enumerate(cases)]
    latest_df = get_latest_points(
        threshold_anomalies(frame(spark, points, SERIES_SCHEMA))
    )
    for row, case in zip(
        to_sorted_tuples(latest_df, "metric", "diff", "is_alert"), cases, strict=True
    ):
        assert row[1:] == pytest.approx(case[2:])


def test_missing_day_ago_bucket_does_not_fall_back_to_adjacent_buckets(spark):
    points = [
        (0, NOON - DAY + offset, 1) for offset in (-QUARTER_HOUR, QUARTER_HOUR)
    ] + [(0, NOON, 9)]
    scored_df = threshold_anomalies(frame(spark, points, SERIES_SCHEMA))
    assert set(to_sorted_tuples(scored_df, "day_ago_value", "is_alert")) == {(None, 0)}


def test_iqr_bounds_match_hand_computed_example(spark):
    day_ago_values = [0, 90, 92, 95, 98, 100, 102, 105, 108, 110, 999]
    points = [(value, NOON, value) for value in (93, 94, 106, 107)]
    points += [
        (metric, NOON - DAY + (n - 5) * QUARTER_HOUR, value)
        for metric, _, _ in points
        for n, value in enumerate(day_ago_values)
    ]
    latest_df = get_latest_points(iqr_anomalies(frame(spark, points, SERIES_SCHEMA)))
    assert set(to_sorted_tuples(latest_df, "n_baseline", "q25", "q75")) == {
        (9, 95, 105)
    }
    assert to_sorted_tuples(latest_df, "value", "is_alert") == [
        (93, 1),
        (94, 0),
        (106, 0),
        (107, 1),
    ]


def test_hourly_buckets_by_attribute_with_and_without_gap_filling(tables):
    tables.add(
        FEED, [feed_row(NOON + timedelta(minutes=m), 1) for m in (0, 59, 60, 180)]
    )
    tables.add(
        MESSAGES, [message_row(NOON, 1, 2), message_row(NOON + HOUR, 1, 2, os=None)]
    )
    logs = tables.warehouse.logs()
    hours = BucketRange(NOON, NOON + 3 * HOUR, HOUR)
    columns = "os", "hm", "views", "messages_sent"
    assert to_sorted_tuples(intraday_metrics(*logs, hours, ["os"]), *columns) == [
        ("iOS", "12:00", 2, 1)
    ]
    assert to_sorted_tuples(
        intraday_metrics(*logs, hours, ["os"], fill_gaps=True), *columns
    ) == [
        *((None, "12:00", 0, 0), (None, "13:00", 0, 1), (None, "14:00", 0, 0)),
        *(("iOS", "12:00", 2, 1), ("iOS", "13:00", 1, 0), ("iOS", "14:00", 0, 0)),
    ]


@pytest.mark.parametrize("detector", ["forecast", "threshold", "iqr"])
def test_spike_enqueues_one_alert_and_writes_curves(spark, tables, out, detector):
    latest_ts = at("2022-07-21 18:45")
    times = [latest_ts - n * QUARTER_HOUR for n in range(200)]
    tables.add(FEED, [feed_row(ts, 1) for ts in times + [latest_ts] * 3 + [NOW] * 50])
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in [*times, NOW]])

    def run_job(now):
        outbox_path = f"{out}/outbox"
        dashboard_url = "https://example.com/board"
        return alert_on_latest(
            tables.warehouse, now, outbox_path, out, "oncall", dashboard_url, detector
        )

    with stopped_at_write(2):
        run_job(NOW)
    run_job(NOW)
    assert run_job(NOW + timedelta(minutes=5)).count() == 6

    (notification,) = spark.read.parquet(f"{out}/outbox").collect()
    assert notification[:3] == ("oncall", "views/2022-07-21 18:45", NOW)
    assert notification.text.splitlines() == [
        "Alert on views at 2022-07-21 18:45",
        "Value: 4.00",
        "Gap to a day earlier: 75.00%",
        *(["Forecast error: 75.00%"] if detector == "forecast" else []),
        "Dashboard: https://example.com/board",
    ]
    curves = to_sorted_tuples(spark.read.parquet(f"{out}/alert_curves").drop("run"))
    assert len(curves) == 96 and {
        ("views", "18:45", 1, 4),
        ("views", "19:00", 1, None),
    } < {*curves}
