"""DuckDB reference queries for 15-minute metrics and anomaly detection."""

from pulsemill.plans.reports_sql import format_decimal_sql
from pulsemill.plans.shared_sql import (
    ACTION_COUNTS,
    CLOSED_BUCKETS_FILTER,
    UNPIVOT_SEGMENTS,
    QUARTER_HOUR,
    RECENT_BUCKETS_FILTER,
    bucket_metrics_cte,
    gaps,
    unpivot_metrics_sql,
)

_EVENTS_CTE = f"""
    logged AS (
        SELECT *, {QUARTER_HOUR} AS ts FROM (
            SELECT 'feed' AS service, * FROM feed_actions
            UNION ALL BY NAME SELECT 'messages' AS service, * FROM message_actions))"""

_METRIC_AGGREGATES = f"""
    count(DISTINCT user_id) FILTER (service = 'feed') AS feed_users, {ACTION_COUNTS},
    likes / nullif(views, 0) AS ctr,
    count(DISTINCT user_id) FILTER (service = 'messages') AS message_users,
    count(user_id) FILTER (service = 'messages') AS messages_sent"""


def _quarter_hours_sql(start_date: str) -> str:
    return f"""
    unnest(range(TIMESTAMP '{start_date}', TIMESTAMP '2022-07-21 19:00', INTERVAL 15 MINUTE))"""


def _scored_series_cte(time_filter: str) -> str:
    series_cte = f"series AS {unpivot_metrics_sql('buckets')}"
    return (
        f"{bucket_metrics_cte(time_filter)}, {series_cte}, {gaps('series', 'series')}"
    )


def quartiles(keys: str) -> str:
    """Build the ``quartiles`` CTE, which scores ``series`` against a per-key IQR baseline."""
    join_condition = " AND ".join(
        f"ago.{k} IS NOT DISTINCT FROM now.{k}" for k in keys.split(", ")
    )
    return f"""
    quartiles AS (
        SELECT *, coalesce(
            q25 - 0.1 * (q75 - q25) - value > 1e-9 OR value - q75 - 0.1 * (q75 - q25) > 1e-9, false
        )::INTEGER AS is_alert
        FROM (
            SELECT now.*, count(ago.value)::INTEGER AS n_baseline,
                quantile_cont(ago.value::DOUBLE, 0.25) AS q25,
                quantile_cont(ago.value::DOUBLE, 0.75) AS q75
            FROM series now LEFT JOIN (
                SELECT *, ts + INTERVAL 15 MINUTE * unnest(range(92, 101)) AS serves FROM series
            ) ago ON {join_condition} AND ago.serves = now.ts
            GROUP BY ALL))"""


_SELECT_LABELLED_BUCKETS = "SELECT ts, ts::DATE AS date, strftime(ts, '%H:%M') AS hm, * EXCLUDE (ts) FROM buckets"

INTRADAY_METRICS = (
    f"WITH {bucket_metrics_cte(RECENT_BUCKETS_FILTER)} {_SELECT_LABELLED_BUCKETS}"
)

INTRADAY_GRID = f"""
    WITH {_EVENTS_CTE},
    buckets AS (
        SELECT ts, {_METRIC_AGGREGATES}
        FROM (SELECT {_quarter_hours_sql("2022-07-07")} AS ts) LEFT JOIN logged USING (ts) GROUP BY ts)
    {_SELECT_LABELLED_BUCKETS}"""

SEGMENT_INTRADAY_GRID = f"""
    WITH {_EVENTS_CTE},
    split AS (FROM logged, {UNPIVOT_SEGMENTS} WHERE {RECENT_BUCKETS_FILTER}),
    grid AS (
        SELECT *, {_quarter_hours_sql("2022-07-07")} AS ts
        FROM (SELECT DISTINCT dimension, dimension_value FROM split))
    SELECT g.*, {_METRIC_AGGREGATES}
    FROM grid g LEFT JOIN split s ON s.dimension = g.dimension AND s.ts = g.ts
        AND s.dimension_value IS NOT DISTINCT FROM g.dimension_value
    GROUP BY g.dimension, g.dimension_value, g.ts"""

SILENT_PERIODS = f"""
    WITH {_EVENTS_CTE},
    silent AS (
        SELECT unnest(['feed', 'messages', 'both']) AS service, ts
        FROM (SELECT {_quarter_hours_sql("2022-06-01")} AS ts)
        EXCEPT SELECT unnest([service, 'both']), ts FROM logged),
    runs AS (
        SELECT *, ts - INTERVAL 15 MINUTE * row_number() OVER (PARTITION BY service ORDER BY ts)
            AS run
        FROM silent)
    SELECT service, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts, count(*) AS buckets
    FROM runs GROUP BY service, run"""

LATE_DATA_REVISIONS = f"""
    WITH {_EVENTS_CTE}, {bucket_metrics_cte(CLOSED_BUCKETS_FILTER)},
    first_seen AS (
        SELECT ts, {_METRIC_AGGREGATES}
        FROM (SELECT ts FROM buckets)
        LEFT JOIN (FROM logged WHERE arrived_at < ts + INTERVAL 15 MINUTE) USING (ts) GROUP BY ts)
    SELECT metric, ts, early.value AS first_value, settled.value AS final_value
    FROM {unpivot_metrics_sql("first_seen")} early JOIN {unpivot_metrics_sql("buckets")} settled USING (metric, ts)
    WHERE early.value IS DISTINCT FROM settled.value"""

THRESHOLD_ANOMALIES = f"WITH {_scored_series_cte(CLOSED_BUCKETS_FILTER)} FROM gaps"

IQR_ANOMALIES = f"WITH {_scored_series_cte(CLOSED_BUCKETS_FILTER)}, {quartiles('metric')} FROM quartiles"

LATEST_DETECTOR_VERDICTS = f"""
    WITH {_scored_series_cte(RECENT_BUCKETS_FILTER)}, {quartiles("metric")}
    SELECT metric, ts, g.value, day_ago_value, diff, g.is_alert AS threshold_alert,
        q25, q75, q.is_alert AS iqr_alert
    FROM gaps g JOIN quartiles q USING (metric, ts) WHERE ts = (SELECT max(ts) FROM buckets)"""

RULE_ALERT_SCAN = f"""
    WITH {_scored_series_cte(CLOSED_BUCKETS_FILTER)}, {quartiles("metric")},
    verdicts AS (
        SELECT rule_id, ts, if(isnan(setting), NULL, setting) AS chosen,
            if(q75 > q25, coalesce(chosen, 0.1) * (q75 - q25), 0) AS margin,
            CASE detector
                WHEN 'threshold' THEN diff - coalesce(chosen, 0.3) > 1e-9
                WHEN 'iqr' THEN q25 - margin - value > 1e-9 OR value - q75 - margin > 1e-9
            END AS breached
        FROM alert_rules LEFT JOIN (
            SELECT gaps.*, q25, q75 FROM gaps JOIN quartiles USING (metric, ts)) USING (metric))
    SELECT rule_id, count(breached) AS tested, count(*) FILTER (breached) AS alerts,
        max(ts) FILTER (breached) AS last_alert
    FROM verdicts GROUP BY ALL"""

ALERT_DAY_OVERLAY = f"""
    WITH {_scored_series_cte(f"event_time >= TIMESTAMP '2022-07-20' AND {CLOSED_BUCKETS_FILTER}")}
    SELECT metric, strftime(ts, '%H:%M') AS hm,
        max(value) FILTER (ts::DATE = '2022-07-20') AS yesterday,
        max(value) FILTER (ts::DATE = '2022-07-21') AS today,
        metric IN (
            SELECT metric FROM gaps WHERE is_alert = 1 AND ts = (SELECT max(ts) FROM buckets)
        ) AS alerting
    FROM gaps GROUP BY metric, hm"""

ALERT_EPISODES = f"""
    WITH {_scored_series_cte(CLOSED_BUCKETS_FILTER)},
    alerts AS (
        SELECT *, ts - INTERVAL 15 MINUTE IS DISTINCT FROM
            lag(ts) OVER (PARTITION BY metric ORDER BY ts) AS opens
        FROM gaps WHERE is_alert = 1),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY metric ORDER BY ts) AS episode
        FROM alerts)
    SELECT metric, min(ts) AS start_ts, max(ts) + INTERVAL 15 MINUTE AS end_ts,
        count(*) AS buckets, max(diff) AS peak_diff
    FROM numbered GROUP BY metric, episode"""

ALERT_SEGMENT_BREAKDOWN = f"""
    WITH {_EVENTS_CTE}, {_scored_series_cte(CLOSED_BUCKETS_FILTER)},
    counted AS (
        SELECT *, unnest([ts, ts + INTERVAL 1 DAY]) AS serves,
            CASE WHEN action = 'like' THEN 'likes' WHEN action = 'view' THEN 'views'
                WHEN service = 'messages' AND user_id IS NOT NULL THEN 'messages_sent' END AS metric
        FROM logged),
    split AS (
        SELECT g.metric, g.ts, dimension, dimension_value, count(*) FILTER (c.ts = g.ts) AS value,
            count(*) FILTER (c.ts < g.ts) AS day_ago_value
        FROM gaps g JOIN counted c ON c.metric = g.metric AND c.serves = g.ts, {UNPIVOT_SEGMENTS}
        WHERE is_alert = 1 GROUP BY ALL)
    FROM split QUALIFY row_number() OVER (
        PARTITION BY metric, ts, dimension
        ORDER BY abs(value - day_ago_value) DESC, dimension_value NULLS FIRST) = 1"""

ALERT_OUTBOX_DELIVERY = f"""
    WITH {_scored_series_cte(RECENT_BUCKETS_FILTER)},
    notices AS (
        SELECT 'alerts' AS channel, metric || strftime(ts, '/%Y-%m-%d %H:%M') AS message_key,
            ts, value, diff, concat_ws(chr(10),
                'Alert on ' || metric || strftime(ts, ' at %Y-%m-%d %H:%M'),
                'Value: ' || {format_decimal_sql("value", 2)},
                'Gap to a day earlier: ' || {format_decimal_sql("100 * diff", 2)} || '%') AS text
        FROM gaps WHERE is_alert = 1)
    FROM notices ANTI JOIN outbox USING (channel, message_key)"""
