"""Compare sketch-based estimates with exact results."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from pulsemill.jobs.sketches import store_user_sketches
from pulsemill.operators.sketches import rolling_user_estimates
from pulsemill.periods import Days
from pulsemill.plans import estimates
from pulsemill.plans.experiments_sql import EXPERIMENT_UNITS
from pulsemill.sources.schemas import FEED
from tests.support import feed_row, run_sql, to_sorted_tuples

DAILY_USERS_SQL = """
    SELECT service, event_time::DATE, list(DISTINCT user_id) FROM (
        SELECT 'feed' AS service, event_time, user_id FROM feed_actions
        UNION ALL SELECT 'messages', event_time, user_id FROM message_actions)
    GROUP BY ALL"""

ROWS_PER_ACCOUNT_SQL = """
    SELECT role, user_id, count(*) AS row_count FROM (
        SELECT 'feed' AS role, user_id FROM feed_actions
        UNION ALL SELECT 'sender', user_id FROM message_actions
        UNION ALL SELECT 'receiver', receiver_id FROM message_actions)
    WHERE user_id IS NOT NULL GROUP BY ALL"""


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, samples, awkward_tables):
    return (
        awkward_tables.folder
        if request.param == "awkward"
        else str(samples / request.param)
    )


@pytest.fixture(scope="module")
def daily_users(folder):
    return {
        row[:2]: set(row[2]) - {None}
        for row in to_sorted_tuples(run_sql(folder, DAILY_USERS_SQL))
    }


def window(daily_users, service, end_date, days):
    return set().union(
        *(daily_users.get((service, end_date - timedelta(n)), ()) for n in range(days))
    )


def test_rolling_users_are_within_five_percent(spark, folder, daily_users):
    rows = to_sorted_tuples(estimates.approx_rolling_users(spark, folder))
    assert [row[:2] for row in rows] == sorted(daily_users)
    for service, day, *counts in rows:
        exact = [len(window(daily_users, service, day, days)) for days in (1, 7, 30)]
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_overlap_error_is_within_five_percent_of_union_size(spark, folder, daily_users):
    rows = to_sorted_tuples(estimates.approx_audience_overlap(spark, folder))
    assert [row[0] for row in rows] == sorted({day for _, day in daily_users})
    for day, *counts in rows:
        feed, senders = (
            window(daily_users, service, day, 30) for service in ("feed", "messages")
        )
        exact = list(
            map(len, (feed, senders, feed | senders, feed & senders, feed - senders))
        )
        assert counts == pytest.approx(exact, abs=max(0.05 * exact[2], 2))
        assert min(counts) >= 0 and counts[3] + counts[4] == counts[0]


def test_deciles_are_observed_values_within_rank_tolerance(spark, folder):
    units = run_sql(folder, EXPERIMENT_UNITS).to_pandas().dropna()
    rows = to_sorted_tuples(estimates.approx_ctr_quantiles(spark, folder))
    assert len(rows) == 9 * units.exp_group.nunique()
    for arm, decile, user_count, value in rows:
        ranks = np.flatnonzero(np.sort(units.ctr[units.exp_group == arm]) == value) + 1
        assert user_count == (units.exp_group == arm).sum()
        assert abs(ranks - user_count * decile / 10).min() <= 0.001 * user_count + 1


def test_heavy_hitters_include_all_frequent_users_and_no_infrequent_users(
    spark, folder
):
    exact = defaultdict(dict)
    for role, user, count in to_sorted_tuples(run_sql(folder, ROWS_PER_ACCOUNT_SQL)):
        exact[role][user] = count
    rows = to_sorted_tuples(estimates.approx_heavy_users(spark, folder))
    for role, counts in exact.items():
        total = sum(counts.values())
        heavy_hitters = {
            user: stats for row_role, user, *stats in rows if row_role == role
        }
        assert {
            user for user, count in counts.items() if count >= 0.002 * total
        } <= set(heavy_hitters)
        for user, stats in heavy_hitters.items():
            assert counts[user] >= 0.001 * total
            assert stats == [pytest.approx(counts[user], abs=0.001 * total), total]


def test_incrementally_stored_sketches_merge_into_rolling_counts(tables, out):
    for day, users in (
        ("2022-07-01", [1, 2]),
        ("2022-07-08", [2, 3]),
        ("2022-07-09", [None]),
    ):
        tables.add(FEED, [feed_row(day, user) for user in users])
        sketches_df = store_user_sketches(tables.warehouse, out, Days.parse(day))
    counts = [row[2:] for row in to_sorted_tuples(rolling_user_estimates(sketches_df))]
    assert counts == [(2, 2, 2), (2, 2, 3), (0, 2, 3)]
