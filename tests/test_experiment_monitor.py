"""Test that finished plans are evicted from the state store and their late rows are still counted."""

import time
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pulsemill.plans.streams_sql import STREAM_EXPERIMENT_MONITOR
from pulsemill.sources.schemas import EXPERIMENT_PLANS, FEED
from pulsemill.streaming import memory
from pulsemill.streaming.experiments import monitor_experiments
from tests.support import (
    assert_same_rows,
    at,
    list_data_files,
    feed_row,
    corrupt_file,
    run_sql,
)


def plan_row(plan_id: int, start_day: int, end_day: int | None) -> dict:
    dates = {
        "start_date": date(2022, 7, start_day),
        "end_date": end_day and date(2022, 7, end_day),
    }
    return {"plan_id": plan_id, "control_group": 0, "treatment_group": 1, **dates}


def events(day: int, users, action: str = "view") -> list[dict]:
    return [
        feed_row(f"2022-07-{day:02}", user, action, exp_group=user % 2)
        for user in users
    ]


def get_plan_ids_in_state(spark, output_dir: str) -> list[int]:
    (checkpoint,) = Path(output_dir).glob("editions/*/checkpoints/updates")
    state_df = spark.read.format("statestore").load(str(checkpoint))
    return sorted(row.key.plan_id for row in state_df.collect())


def test_last_plan_is_evicted_from_state_after_retention_expires(
    spark, tables, out, monkeypatch
):
    monkeypatch.setattr(memory, "_MARGIN", "0 seconds")
    tables.add(EXPERIMENT_PLANS, [plan_row(1, 1, 2)])
    tables.add(FEED, events(1, range(6)) + events(2, range(3), "like"))
    expiry = int(time.time()) + 20
    retention = datetime.fromtimestamp(expiry, UTC).replace(tzinfo=None) - at(
        "2022-07-03"
    )
    monitor_experiments(tables.warehouse, out, retention)
    assert get_plan_ids_in_state(spark, out) == [1] * 6

    time.sleep(max(0, expiry + 1 - time.time()))
    for late_rows in (events(1, [0, 1, 7]), events(2, [1, 5, 7], "like")):
        tables.add(FEED, late_rows)
        results = monitor_experiments(tables.warehouse, out, retention)
    assert get_plan_ids_in_state(spark, out) == []
    assert_same_rows(results, run_sql(tables.folder, STREAM_EXPERIMENT_MONITOR))


def test_state_holds_only_active_plans_and_late_rows_skip_other_plans_files(
    spark, tables, out
):
    tables.add(
        EXPERIMENT_PLANS, [plan_row(1, 1, 2), plan_row(2, 3, 4), plan_row(3, 1, None)]
    )
    tables.add(
        FEED, events(1, range(4)) + events(3, range(4)) + events(3, [0, 1], "like")
    )
    monitor_experiments(tables.warehouse, out, timedelta(days=1))
    (other_plan_file,) = (
        file for file in list_data_files(out) if "2022-07-04" in str(file)
    )
    corrupt_file(other_plan_file)
    tables.add(FEED, events(2, [2, 3], "like"))
    results = monitor_experiments(tables.warehouse, out, timedelta(days=1))
    assert get_plan_ids_in_state(spark, out) == [3] * 4
    assert_same_rows(results, run_sql(tables.folder, STREAM_EXPERIMENT_MONITOR))
