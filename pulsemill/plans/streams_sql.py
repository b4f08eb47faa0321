"""DuckDB reference queries that compute the streaming jobs' final output in batch."""

from pulsemill.plans.engagement_sql import SERVICE_DAILY_METRICS_CTE
from pulsemill.plans.experiments_sql import PLAN_UNITS_CTE
from pulsemill.plans.ingestion_sql import FEED_LINES
from pulsemill.plans.monitoring_sql import quartiles
from pulsemill.plans.shared_sql import (
    ACTION_COUNTS,
    CLOSED_BUCKETS_FILTER,
    QUARTER_HOUR,
    bucket_metrics_cte,
    gaps,
    unpivot_metrics_sql,
    welch_cte,
)
from pulsemill.plans.slices_sql import USER_ACTIVITY_ALL

_ON_TIME_FILTER = f"{CLOSED_BUCKETS_FILTER} AND arrived_at < ts + INTERVAL 15 MINUTE"

STREAM_INTRADAY_METRICS = (
    f"WITH {bucket_metrics_cte(CLOSED_BUCKETS_FILTER)} FROM buckets"
)

STREAM_CLOSED_BUCKETS = f"""
    SELECT {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS feed_users, {ACTION_COUNTS},
        likes / nullif(views, 0) AS ctr
    FROM feed_actions
    WHERE arrived_at < ts + INTERVAL 75 MINUTE
        AND ts + INTERVAL 75 MINUTE <= TIMESTAMP '2022-07-21 19:07'
    GROUP BY ts"""

STREAM_BUCKET_CORRECTIONS = f"""
    SELECT ts, count(DISTINCT user_id) AS feed_users, {ACTION_COUNTS},
        likes / nullif(views, 0) AS ctr,
        count(*) FILTER (arrived_at >= ts + INTERVAL 75 MINUTE) AS late_rows
    FROM (SELECT *, {QUARTER_HOUR} AS ts FROM feed_actions)
    GROUP BY ts HAVING late_rows > 0"""

STREAM_DAILY_KPIS = f"""
    WITH {SERVICE_DAILY_METRICS_CTE}
    SELECT event_date, dau, mau, likes, views, ctr, stickiness FROM days WHERE service = 'feed'"""

STREAM_USER_ACTIVITY = f"SELECT * EXCLUDE (age, gender, os) FROM ({USER_ACTIVITY_ALL})"

STREAM_THRESHOLD_ALERTS = f"""
    WITH {bucket_metrics_cte(_ON_TIME_FILTER, "at_own_end")},
    {bucket_metrics_cte(f"{_ON_TIME_FILTER} + INTERVAL 1 DAY", "a_day_later")},
    {gaps(unpivot_metrics_sql("at_own_end"), unpivot_metrics_sql("a_day_later"))}
    SELECT * EXCLUDE (is_alert) FROM gaps WHERE is_alert = 1"""

STREAM_IQR_ALERTS = f"""
    WITH buckets AS (
        SELECT os, {QUARTER_HOUR} AS ts, {ACTION_COUNTS}
        FROM feed_actions WHERE {_ON_TIME_FILTER} GROUP BY ALL),
    series AS (
        SELECT os, unnest(['likes', 'views']) AS metric, ts, unnest([likes, views]) AS value
        FROM buckets),
    {quartiles("os, metric")}
    SELECT os, metric, ts, value, q25, q75 FROM quartiles WHERE is_alert = 1"""

STREAM_OUTAGE_NOTICES = f"""
    WITH events AS (
        SELECT 'feed' AS service, {QUARTER_HOUR} AS ts, arrived_at FROM feed_actions
        UNION ALL SELECT 'messages', {QUARTER_HOUR}, arrived_at FROM message_actions),
    down AS (
        SELECT service, ts
        FROM (VALUES ('feed'), ('messages')) AS services(service),
            range(TIMESTAMP '2022-06-01', TIMESTAMP '2022-07-21 19:00', INTERVAL 15 MINUTE) AS g(ts)
        EXCEPT SELECT service, ts FROM events
        WHERE arrived_at >= ts AND arrived_at < ts + INTERVAL 15 MINUTE),
    numbered AS (
        SELECT *, epoch(ts) - 900 * row_number() OVER (PARTITION BY service ORDER BY ts) AS run
        FROM down),
    runs AS (
        SELECT service, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS stop
        FROM numbered GROUP BY service, run)
    SELECT service, start_ts, nullif(stop, TIMESTAMP '2022-07-21 19:00') AS end_ts, (
        SELECT count(*) FROM events e
        WHERE e.service = runs.service AND ts >= start_ts AND ts < stop
            AND arrived_at >= ts + INTERVAL 15 MINUTE) AS recovered_rows
    FROM runs"""

STREAM_EXPERIMENT_MONITOR = f"""
    WITH {PLAN_UNITS_CTE},
    wanted AS (SELECT plan_id FROM experiment_plans),
    observed AS (SELECT *, ctr AS value FROM plan_units),
    {welch_cte("plan_id")}
    SELECT plan_id, n_control, n_treatment, mean_control, mean_treatment, t, df, p_value
    FROM welch"""

STREAM_EXPORT_INGEST = f"""
    SELECT export_id, count(line_no) FILTER (reason IS NULL) AS good_lines,
        count(reason) AS bad_lines, min(event_time) FILTER (reason IS NULL) AS first_event,
        max(event_time) FILTER (reason IS NULL) AS last_event
    FROM (SELECT DISTINCT export_id FROM feed_exports) LEFT JOIN {FEED_LINES} USING (export_id)
    GROUP BY ALL"""
