"""Test queries on small inputs against hand-computed results."""

import math
from datetime import date, timedelta

import pytest

from pulsemill.plans.catalog import discover_queries
from pulsemill.sources.schemas import ALERT_RULES, EXPERIMENT_PLANS, FEED, MESSAGES
from tests.support import at, feed_row, message_row, to_sorted_tuples

NOON = at("2022-07-20 12:00")
DAY = date(2022, 7, 20)
DAY_BEFORE = NOON - timedelta(1)
# Welch's t-test of (0, 0) vs. (0, 1): effect, t-statistic, degrees of freedom and two-sided p-value (Cauchy).
ONE_OF_TWO_EXPECTED = (0.5, -1.0, 1.0, pytest.approx(0.5))


@pytest.fixture
def result(spark, tables):
    def run_query(name: str, where: str = "true") -> list[tuple]:
        return to_sorted_tuples(
            discover_queries()[name](spark, tables.folder).filter(where)
        )

    return run_query


def after(minutes: int):
    return NOON + timedelta(minutes=minutes)


def make_two_users_per_arm(event_time: str) -> list[dict]:
    """Return one view per user, with users 0 and 1 in arm 1 and users 2 and 3 in arm 2."""
    return [feed_row(event_time, user, exp_group=1 + user // 2) for user in range(4)]


def add_view_drop_events(tables) -> None:
    baseline_rows = [
        feed_row(DAY_BEFORE, 1, os=os)
        for os in ("iOS", "Android", "Android", "Android")
    ]
    tables.add(FEED, [*baseline_rows, feed_row(NOON, 1, gender=None)])
    tables.add(MESSAGES, [message_row(ts, 1, 2) for ts in (DAY_BEFORE, NOON)])


def test_late_data_revisions(tables, result):
    tables.add(
        FEED,
        [feed_row(NOON, 1, "like", after(14)), feed_row(NOON, 1, "view", after(15))],
    )
    tables.add(MESSAGES, [message_row(NOON, 1, 2)])
    assert result("late_data_revisions") == [
        ("ctr", NOON, None, 1),
        ("views", NOON, 0, 1),
    ]


def test_silent_periods(tables, result):
    start = at("2022-06-01")
    half_past = at("2022-06-01 00:30")
    end = at("2022-07-21 19:00")
    tables.add(FEED, [feed_row("2022-06-01 00:29:59", None, None)])
    gaps = [(start, at("2022-06-01 00:15"), 1), (half_past, end, 4874)]
    assert result("silent_periods") == [
        *((service, *gap) for service in ("both", "feed") for gap in gaps),
        ("messages", start, end, 50 * 96 + 19 * 4),
    ]


def test_alert_segment_breakdown(tables, result):
    add_view_drop_events(tables)
    assert result("alert_segment_breakdown") == [
        ("views", NOON, "age", "30", 1, 4),
        ("views", NOON, "gender", "0", 0, 4),
        ("views", NOON, "os", "Android", 0, 3),
    ]


def test_rule_alert_scan(tables, result):
    add_view_drop_events(tables)
    rules = [
        ("views", "threshold", None),
        ("views", "threshold", 0.75),
        ("views", "iqr", math.nan),
    ]
    rules += [("likes", "threshold", 0.0), ("Views", "threshold", None)]
    columns = "rule_id", "metric", "detector", "setting"
    tables.add(
        ALERT_RULES, [dict(zip(columns, (n, *rule))) for n, rule in enumerate(rules)]
    )
    fired = (1, 1, NOON)
    not_fired = (1, 0, None)
    not_evaluated = (0, 0, None)
    assert [row[1:] for row in result("rule_alert_scan")] == [
        fired,
        not_fired,
        fired,
        *[not_evaluated] * 2,
    ]


def test_latest_detector_verdicts(spark, tables):
    add_view_drop_events(tables)
    verdicts_df = discover_queries()["latest_detector_verdicts"](spark, tables.folder)
    columns = "metric", "ts", "diff", "threshold_alert", "q25", "iqr_alert"
    assert to_sorted_tuples(
        verdicts_df.filter("metric IN ('views', 'likes', 'feed_users')"), *columns
    ) == [
        ("feed_users", NOON, 0, 0, 1, 0),
        ("likes", NOON, None, 0, 0, 0),
        ("views", NOON, 0.75, 1, 4, 1),
    ]


def test_experiment_daily_progress(tables, result):
    tables.add(
        FEED,
        [
            *make_two_users_per_arm("2022-07-14"),
            feed_row("2022-07-16", 3, "like", exp_group=2),
        ],
    )
    daily_stats = [
        row[3:] for row in result("experiment_daily_progress", "control_group = 1")
    ]
    no_users = (0, 0, None, None, None, None)
    no_likes = (2, 2, 0, None, None, None)
    assert daily_stats == [
        no_users,
        no_likes,
        no_likes,
        *[(2, 2, *ONE_OF_TWO_EXPECTED)] * 4,
    ]


def test_experiment_before_after(tables, result):
    dates = "2022-07-12", "2022-07-13"
    tables.add(
        FEED,
        [
            row
            for day in dates
            for row in (*make_two_users_per_arm(day), feed_row(day, 0, "like"))
        ],
    )
    tables.add(
        FEED, [feed_row(dates[1], 3, "like", exp_group=2), feed_row(dates[1], 9)]
    )
    assert result("experiment_before_after") == [
        (0, 3, 0, 0, *[None] * 4),
        (1, 2, 2, 2, *ONE_OF_TWO_EXPECTED),
    ]


def test_experiment_message_guardrail(tables, result):
    tables.add(FEED, make_two_users_per_arm("2022-07-13"))
    messages = [("2022-07-19", 3, None), ("2022-07-20", 0, 1), ("2022-07-19", 9, 0)]
    tables.add(MESSAGES, [message_row(*message) for message in messages])
    assert result("experiment_message_guardrail")[1] == (
        1,
        2,
        2,
        2,
        0,
        *ONE_OF_TWO_EXPECTED,
    )


def test_experiment_segment_effects(tables, result):
    age_change_row = feed_row("2022-07-14", 3, "like", exp_group=2, age=31)
    tables.add(FEED, [*make_two_users_per_arm("2022-07-13"), age_change_row])
    assert result("experiment_segment_effects") == [
        ("age", "30", 2, 1, 0, None, None, None),
        ("age", "31", 0, 1, None, None, None, None),
        ("gender", "0", 2, 2, *ONE_OF_TWO_EXPECTED),
        ("os", "iOS", 2, 2, *ONE_OF_TWO_EXPECTED),
    ]


def test_planned_split_audit(tables, result):
    arms = {"control_group": 1, "treatment_group": 2}
    start_dates = [DAY, DAY + timedelta(1)]
    tables.add(
        EXPERIMENT_PLANS,
        [{"plan_id": n, "start_date": start_dates[n], **arms} for n in (0, 1)],
    )
    tables.add(FEED, [feed_row(NOON, user) for user in (1, 1, 2, 3, None)])
    tables.add(
        FEED,
        [feed_row(NOON, 3, None, exp_group=2), feed_row(DAY_BEFORE, 4, exp_group=2)],
    )
    imbalanced_split = (0, 3, 1, 1, 1.0, pytest.approx(math.erfc(math.sqrt(0.5))))
    assert result("planned_split_audit") == [imbalanced_split, (1, 0, 0, 0, None, None)]


def test_experiment_duration_plan(tables, result):
    tables.add(FEED, [feed_row("2022-07-12", 1), feed_row("2022-07-11", 2)])
    tables.add(
        FEED, [feed_row("2022-07-10", 2, "like", exp_group=arm) for arm in (3, 4)]
    )
    mde = 2.801585 * math.sqrt(2)
    assert result(
        "experiment_duration_plan", "metric = 'ctr' AND duration_days <= 3"
    ) == [
        ("ctr", 1, 1, None, None, None),
        ("ctr", 2, 2, 0, 0, None),
        ("ctr", 3, 2, 0.5, pytest.approx(mde), pytest.approx(200 * mde)),
    ]


def test_audience_split_and_engagement(tables, result):
    tables.add(FEED, [feed_row(NOON, user) for user in (1, 1, 2, 3, None)])
    tables.add(
        FEED,
        [
            feed_row(NOON, 2, "like"),
            feed_row("2022-06-21", 4),
            feed_row("2022-06-20", 5),
        ],
    )
    messages = [(NOON, 1, None), (NOON, None, 3), ("2022-07-21", 2, 3)]
    tables.add(MESSAGES, [message_row(*message) for message in messages])
    assert result("audience_split")[-1] == (DAY, 3, 2, 1, 1, 2)
    assert result("audience_engagement")[-2:] == [
        (DAY, "both", 2, 2, 1, 3, 1 / 3, 1.5, 100),
        (DAY, "feed_only", 1, 2, 0, 1, 0, 1, 50),
    ]


def test_period_comparison(tables, result):
    users_by_day = {"2022-06-20": [1, 2, 3], "2022-07-13": [1, 4], "2022-07-20": [1]}
    tables.add(
        FEED, [feed_row(day, user) for day, ids in users_by_day.items() for user in ids]
    )
    tables.add(MESSAGES, [message_row("2022-07-13", 4, 1)] * 2)
    assert {
        row[1]: row[2:]
        for row in result("period_comparison", "event_date = '2022-07-20'")
    } == {
        "feed_dau": (1, 2, 3),
        "views_per_user": (1, 1, 1),
        "ctr": (0, 0, 0),
        "feed_stickiness": (50, 50, 100),
        "both_dau": (0, 1, 0),
        "feed_only_dau": (1, 1, 3),
        "message_dau": (None, 1, None),
        "messages_sent": (None, 2, None),
        "messages_per_user": (None, 2, None),
        "message_stickiness": (None, 100, None),
    }


def test_segment_daily_kpis(tables, result):
    tables.add(
        FEED,
        [
            feed_row(DAY_BEFORE, 2),
            feed_row(NOON, 1),
            feed_row(NOON, 1, "like", os=None),
        ],
    )
    tables.add(FEED, [feed_row(NOON, None, os="")])
    assert [
        row[2:] for row in result("segment_daily_kpis", "dimension = 'os'")[1:]
    ] == [
        (None, 1, 1, 1, 0, None, 100),
        ("", 0, 0, 0, 1, 0, None),
        ("iOS", 1, 2, 0, 1, 0, 50),
    ]
