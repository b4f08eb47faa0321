"""DuckDB reference SQL for the daily product metrics."""

from pulsemill.plans.shared_sql import ACTION_COUNTS, UNPIVOT_SEGMENTS


def rolling_daily_metrics_cte(events_sql: str, keys: str) -> str:
    """Build the ``days`` CTE: DAU, rolling 30-day MAU, likes and views per key and date."""
    key_condition = " AND ".join(
        f"v.{k} IS NOT DISTINCT FROM d.{k}" for k in keys.split(", ")
    )
    return f"""
    counted AS (SELECT *, event_time::DATE AS event_date FROM ({events_sql})),
    visits AS (SELECT DISTINCT {keys}, event_date, user_id FROM counted),
    totals AS (
        SELECT *, (
            SELECT count(DISTINCT user_id) FROM visits v
            WHERE {key_condition} AND v.event_date BETWEEN d.event_date - 29 AND d.event_date) AS mau
        FROM (
            SELECT {keys}, event_date, count(DISTINCT user_id) AS dau,
                count(user_id) AS signed_in_rows, {ACTION_COUNTS}
            FROM counted GROUP BY ALL) d),
    days AS (
        SELECT *, 100 * dau / nullif(mau, 0) AS stickiness, likes / nullif(views, 0) AS ctr,
            views / nullif(dau, 0) AS views_per_user
        FROM totals)"""


SERVICE_DAILY_METRICS_CTE = rolling_daily_metrics_cte(
    """
    SELECT 'feed' AS service, event_time, user_id, action FROM feed_actions
    UNION ALL SELECT 'messages', event_time, user_id, NULL FROM message_actions""",
    "service",
)

DAILY_FEED_KPIS = f"""
    SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS dau, {ACTION_COUNTS},
        likes / nullif(views, 0) AS ctr, views / nullif(dau, 0) AS views_per_user
    FROM feed_actions GROUP BY event_date"""

DAILY_MESSAGE_KPIS = """
    SELECT event_time::DATE AS event_date, count(DISTINCT user_id) AS dau,
        count(user_id) AS messages_sent, messages_sent / nullif(dau, 0) AS messages_per_user
    FROM message_actions GROUP BY event_date"""

DAILY_STICKINESS = f"WITH {SERVICE_DAILY_METRICS_CTE} SELECT service, event_date, dau, mau, stickiness FROM days"

SEGMENT_DAILY_KPIS = f"""
    WITH {rolling_daily_metrics_cte(f"FROM feed_actions, {UNPIVOT_SEGMENTS}", "dimension, dimension_value")}
    SELECT event_date, dimension, dimension_value, dau, mau, likes, views, ctr, stickiness
    FROM days"""

AUDIENCE_SPLIT = """
    WITH visits AS (SELECT DISTINCT event_time::DATE AS event_date, user_id FROM feed_actions),
    sends AS (SELECT DISTINCT event_time::DATE AS event_date, user_id FROM message_actions),
    marked AS (
        SELECT *, EXISTS (FROM sends s WHERE s.user_id = v.user_id) AS ever,
            EXISTS (FROM sends s WHERE s.user_id = v.user_id AND s.event_date = v.event_date)
                AS same_day
        FROM visits v)
    SELECT event_date, count(user_id) AS feed_dau,
        count(user_id) FILTER (ever) AS both_ever,
        count(user_id) FILTER (NOT ever) AS feed_only_ever,
        count(user_id) FILTER (same_day) AS both_same_day,
        count(user_id) FILTER (NOT same_day) AS feed_only_same_day
    FROM marked GROUP BY ALL"""

_FEED_WITH_AUDIENCE = """
    SELECT *, if(EXISTS (FROM message_actions m WHERE m.user_id = f.user_id), 'both', 'feed_only')
        AS audience
    FROM feed_actions f WHERE user_id IS NOT NULL"""

AUDIENCE_ENGAGEMENT = f"""
    WITH {rolling_daily_metrics_cte(_FEED_WITH_AUDIENCE, "audience")}
    SELECT event_date, audience, dau, mau, likes, views, ctr, views_per_user, stickiness
    FROM days"""

_USER_EVENTS_CTE = """
    user_events AS (
        SELECT service, user_id, action, event_time::DATE AS day FROM (
            SELECT 'feed' AS service, user_id, action, event_time FROM feed_actions
            UNION ALL SELECT 'messages', user_id, NULL, event_time FROM message_actions)
        WHERE user_id IS NOT NULL)"""

COHORT_RETENTION = f"""
    WITH {_USER_EVENTS_CTE},
    users AS (
        SELECT service, min(day) AS cohort_date, max(day) AS last_day, list(DISTINCT day) AS days
        FROM user_events WHERE day BETWEEN '2022-06-01' AND '2022-07-20' GROUP BY service, user_id),
    calendar AS (SELECT DATE '2022-06-01' + n::INTEGER AS event_date FROM range(50) AS steps(n))
    SELECT service, cohort_date, event_date, (event_date - cohort_date)::INTEGER AS day_offset,
        count(*) AS cohort_size, count(*) FILTER (list_contains(days, event_date)) AS active_users,
        count(*) FILTER (last_day >= event_date) AS remaining_users,
        active_users / cohort_size AS retention
    FROM users JOIN calendar ON event_date >= cohort_date
    GROUP BY service, cohort_date, event_date"""

USER_REGISTRY_MERGE = f"""
    WITH {_USER_EVENTS_CTE}
    SELECT user_id, if(min(service) = max(service), min(service) || '_only', 'both') AS audience,
        min(day) FILTER (service = 'feed') AS first_feed_date,
        max(day) FILTER (service = 'feed') AS last_feed_date,
        min(day) FILTER (service = 'messages') AS first_sent_date,
        max(day) FILTER (service = 'messages') AS last_sent_date,
        count(DISTINCT day) AS active_days, count(*) FILTER (action = 'view') AS views,
        count(*) FILTER (action = 'like') AS likes,
        count(*) FILTER (service = 'messages') AS messages_sent
    FROM user_events GROUP BY user_id"""

USER_SESSIONS = f"""
    WITH events AS (
        SELECT user_id, event_time, action, true AS in_feed FROM feed_actions
        UNION ALL SELECT user_id, event_time, NULL, false FROM message_actions),
    marked AS (
        SELECT *, event_time > INTERVAL 30 MINUTE
            + lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS resumes
        FROM events WHERE user_id IS NOT NULL),
    numbered AS (
        SELECT *, 1 + count(*) FILTER (resumes) OVER (PARTITION BY user_id ORDER BY event_time)
            AS session_no
        FROM marked)
    SELECT user_id, session_no, start_ts, end_ts, feed_rows, views, likes, messages_sent
    FROM (
        SELECT user_id, session_no, min(event_time) AS start_ts, max(event_time) AS end_ts,
            count(*) FILTER (in_feed) AS feed_rows, {ACTION_COUNTS},
            count(*) FILTER (NOT in_feed) AS messages_sent
        FROM numbered GROUP BY ALL)"""
