"""DuckDB reference SQL for event log ingestion, data quality checks and exports."""

from pulsemill.plans.shared_sql import ACTION_COUNTS


def _parsed_lines_sql(
    table: str, integer_columns: dict[str, str], string_columns: list[str]
) -> str:
    """Build SQL that parses each exported TSV data line into strings and a rejection reason."""
    field_exprs = ", ".join(
        rf"nullif(cells[list_position(header, '{name}')], '\N') AS {name}"
        for name in ("time", *integer_columns, *string_columns)
    )
    has_invalid_integer = " OR ".join(
        f"{name} IS NOT NULL AND (NOT regexp_full_match({name}, '-?[0-9]+')"
        f" OR try_cast({name} AS {sql_type}) IS NULL)"
        for name, sql_type in integer_columns.items()
    )
    return rf"""(
        WITH files AS (
            SELECT DISTINCT export_id,
                [regexp_replace(raw, '\r$', '') FOR raw IN string_split(body, chr(10))] AS lines
            FROM {table}),
        numbered AS (
            SELECT export_id, string_split(lines[1], chr(9)) AS header, unnest(lines) AS line,
                generate_subscripts(lines, 1)::INTEGER AS line_no
            FROM files),
        split AS (
            SELECT *, string_split(line, chr(9)) AS cells, {field_exprs}
            FROM numbered WHERE line_no > 1 AND line <> '')
        SELECT *, try_strptime(time, '%Y-%m-%d %H:%M:%S') AS event_time,
            CASE WHEN len(cells) <> len(header) THEN 'field_count'
                WHEN event_time IS NULL OR len(time) <> 19 OR event_time::VARCHAR <> time
                    THEN 'time'
                WHEN {has_invalid_integer} THEN 'integer' END AS reason
        FROM split)"""


_INTEGER_COLUMN_TYPES = {"user_id": "BIGINT", "age": "INTEGER", "gender": "INTEGER"}
FEED_LINES = _parsed_lines_sql(
    "feed_exports", _INTEGER_COLUMN_TYPES | {"exp_group": "INTEGER"}, ["action", "os"]
)
MESSAGE_LINES = _parsed_lines_sql(
    "message_exports", _INTEGER_COLUMN_TYPES | {"reciever_id": "BIGINT"}, ["os"]
)

FEED_EXPORT_INGEST = f"""
    SELECT export_id, line_no, event_time, user_id::BIGINT AS user_id, action,
        exp_group::INTEGER AS exp_group, age::INTEGER AS age, gender::INTEGER AS gender, os
    FROM {FEED_LINES} WHERE reason IS NULL"""

MESSAGE_EXPORT_MERGE = f"""
    SELECT event_time::DATE AS event_date, count(*) AS row_count,
        count(*) FILTER (added) AS added_rows,
        count(DISTINCT user_id) AS senders, count(DISTINCT receiver_id) AS receivers
    FROM (
        SELECT event_time, user_id, receiver_id, false AS added FROM message_actions
        UNION ALL
        SELECT event_time, user_id::BIGINT, reciever_id::BIGINT, true
        FROM {MESSAGE_LINES} WHERE reason IS NULL)
    GROUP BY ALL"""

EXPORT_QUARANTINE = f"""
    SELECT 'feed' AS service, export_id, line_no, line, reason
    FROM {FEED_LINES} WHERE reason IS NOT NULL
    UNION ALL
    SELECT 'messages', export_id, line_no, line, reason
    FROM {MESSAGE_LINES} WHERE reason IS NOT NULL"""

_COMBINED_LOGS = """(
    SELECT 'feed' AS service, * FROM feed_actions
    UNION ALL BY NAME SELECT 'messages' AS service, * FROM message_actions)"""

EVENT_LOG_STORE = f"""
    SELECT service, event_time::DATE AS event_date, count(*) AS row_count,
        count(DISTINCT user_id) AS users, min(event_time) AS first_event,
        max(event_time) AS last_event, max(arrived_at) AS last_arrival
    FROM {_COMBINED_LOGS} GROUP BY ALL"""

EVENT_LOG_QUALITY = f"""
    SELECT service, event_time::DATE AS event_date, count(*) AS row_count,
        count(*) FILTER (user_id IS NULL) AS no_user,
        count(*) FILTER (if(service = 'feed', coalesce(action NOT IN ('view', 'like'), true),
            receiver_id IS NULL)) AS bad_content,
        count(*) FILTER (age IS NULL OR gender IS NULL OR os IS NULL) AS no_attribute,
        count(*) - count(DISTINCT (
            event_time, user_id, action, exp_group, receiver_id, age, gender, os)) AS repeated,
        count(*) FILTER (arrived_at > event_time + INTERVAL 1 HOUR) AS late,
        count(*) FILTER (event_time > arrived_at) AS ahead
    FROM {_COMBINED_LOGS} GROUP BY ALL"""

USER_FEED_EXTRACT_TSV = f"""
    SELECT * EXCLUDE (likes), likes FROM (
        SELECT event_time::DATE AS event_date, user_id, age, gender, os, {ACTION_COUNTS}
        FROM feed_actions GROUP BY ALL)"""

FEED_KPIS_DATABASE_ROUNDTRIP = f"""
    SELECT event_time::DATE AS event_date, os, gender, age, count(DISTINCT user_id) AS dau,
        {ACTION_COUNTS}, likes / nullif(views, 0) AS ctr
    FROM feed_actions GROUP BY event_date, os, gender, age"""
