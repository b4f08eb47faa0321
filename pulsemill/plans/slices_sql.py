"""DuckDB reference queries for per-user activity and the daily summary."""

from pulsemill.plans.shared_sql import ACTION_COUNTS, UNPIVOT_SEGMENTS, LATEST_FIRST

_MEASURES = "views, likes, messages_received, messages_sent, users_received, users_sent"
_ZERO_FILLED_MEASURES = ", ".join(
    f"coalesce({name}, 0) AS {name}" for name in _MEASURES.split(", ")
)

_EVENTS_CTE = """
    feed AS (SELECT *, event_time::DATE AS event_date FROM feed_actions WHERE user_id IS NOT NULL),
    messages AS (
        SELECT *, event_time::DATE AS event_date FROM message_actions
        WHERE user_id IS NOT NULL AND receiver_id IS NOT NULL)"""

_ACTIVITY_CTE = f"""
    {_EVENTS_CTE},
    browsed AS (SELECT event_date, user_id, {ACTION_COUNTS} FROM feed GROUP BY ALL),
    sent AS (
        SELECT event_date, user_id,
            count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM messages GROUP BY ALL),
    received AS (
        SELECT event_date, receiver_id AS user_id,
            count(*) AS messages_received, count(DISTINCT messages.user_id) AS users_received
        FROM messages GROUP BY event_date, receiver_id),
    profiles AS (
        SELECT event_date, user_id, age, gender, os, on_feed
        FROM (SELECT *, true AS on_feed FROM feed
            UNION ALL BY NAME SELECT *, false AS on_feed FROM messages)
        QUALIFY row_number() OVER (
            PARTITION BY event_date, user_id ORDER BY on_feed DESC, {LATEST_FIRST}) = 1),
    activity AS (
        SELECT event_date, user_id, age, gender, os, {_ZERO_FILLED_MEASURES}, on_feed
        FROM browsed
        FULL JOIN sent USING (event_date, user_id)
        FULL JOIN received USING (event_date, user_id)
        LEFT JOIN profiles USING (event_date, user_id))"""


def _slices_sql(activity_query: str) -> str:
    sum_exprs = ", ".join(
        f"sum({name})::BIGINT AS {name}" for name in _MEASURES.split(", ")
    )
    return f"""
    SELECT event_date, dimension, dimension_value, {sum_exprs}
    FROM ({activity_query}), {UNPIVOT_SEGMENTS} GROUP BY ALL"""


USER_MESSAGE_ACTIVITY = f"""
    WITH {_ACTIVITY_CTE}
    SELECT event_date, user_id, messages_sent, users_sent, messages_received, users_received
    FROM activity WHERE messages_sent + messages_received > 0"""

USER_ACTIVITY_ALL = f"WITH {_ACTIVITY_CTE} SELECT * EXCLUDE (on_feed) FROM activity"

FEED_USER_ACTIVITY = f"{USER_ACTIVITY_ALL} WHERE on_feed"

DAILY_SLICES_ETL = f"""
    WITH {_ACTIVITY_CTE} {_slices_sql("FROM activity WHERE on_feed AND event_date = '2022-07-20'")}"""

SLICES_ALL_USERS_BACKFILL = f"WITH {_ACTIVITY_CTE} {_slices_sql('FROM activity')}"

SLICES_REFRESH_PLAN = """
    WITH loaded AS (
        SELECT event_date, max(loaded_at) AS last_loaded_at, count(DISTINCT loaded_at) AS times
        FROM slice_loads GROUP BY ALL),
    arrivals AS (
        SELECT event_time::DATE AS event_date, arrived_at FROM feed_actions
        UNION ALL SELECT event_time::DATE, arrived_at FROM message_actions)
    SELECT event_date, last_loaded_at, coalesce(times, 0) AS loads, count(arrived_at) AS log_rows,
        count(arrived_at) FILTER (times IS NULL OR arrived_at > last_loaded_at) AS unseen_rows,
        CASE WHEN loads = 0 THEN 'missing' WHEN unseen_rows > 0 THEN 'stale' ELSE 'current' END
            AS status
    FROM loaded FULL JOIN arrivals USING (event_date)
    WHERE event_date < '2022-07-21' GROUP BY event_date, last_loaded_at, times"""

SLICES_INCREMENTAL_MERGE = f"""
    WITH {_ACTIVITY_CTE},
    due AS (SELECT event_date FROM ({SLICES_REFRESH_PLAN}) WHERE status <> 'current')
    SELECT *, true AS refreshed
    FROM ({_slices_sql("FROM activity WHERE on_feed AND event_date IN (FROM due)")})
    UNION ALL
    SELECT event_date, dimension, dimension_value, {_MEASURES}, false
    FROM slice_loads WHERE event_date NOT IN (FROM due)"""

SLICE_LOADS_REPAIR = f"""
    SELECT event_date, dimension, dimension_value, {_MEASURES}, loaded_at,
        count(*) OVER slice AS copies
    FROM slice_loads
    WINDOW slice AS (PARTITION BY event_date, dimension, dimension_value)
    QUALIFY row_number() OVER (slice ORDER BY loaded_at DESC,
        {", ".join(f"{name} DESC NULLS LAST" for name in _MEASURES.split(", "))}) = 1"""

SLICES_AS_WRITTEN = f"""
    WITH {_EVENTS_CTE},
    browsed AS (
        SELECT event_date, user_id, age, gender, os, {ACTION_COUNTS} FROM feed GROUP BY ALL),
    sent AS (
        SELECT event_date, user_id,
            count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
        FROM messages GROUP BY event_date, user_id, age, gender, os),
    received AS (
        SELECT DISTINCT event_date, receiver_id AS user_id,
            count(*) AS messages_received, count(DISTINCT messages.user_id) AS users_received
        FROM messages GROUP BY event_date, receiver_id, age, gender, os),
    fanned_out AS (
        SELECT event_date, age, gender, os, {_ZERO_FILLED_MEASURES}
        FROM browsed LEFT JOIN (FROM sent LEFT JOIN received USING (event_date, user_id))
            USING (event_date, user_id))
    {_slices_sql("FROM fanned_out")}"""
