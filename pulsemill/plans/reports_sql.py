"""DuckDB reference queries for the daily reports."""

from pulsemill.plans.engagement_sql import (
    AUDIENCE_SPLIT,
    DAILY_FEED_KPIS,
    SERVICE_DAILY_METRICS_CTE,
)


def format_decimal_sql(expr: str, decimals: int) -> str:
    """Build SQL that formats ``expr`` to ``decimals`` places, rounding its string form half up."""
    return f"round(({expr})::VARCHAR::DECIMAL(38, 20), {decimals})::VARCHAR"


_LAST_WEEK_KPIS = (
    f"({DAILY_FEED_KPIS}) WHERE event_date BETWEEN '2022-07-14' AND '2022-07-20'"
)

DAILY_FEED_REPORT = f"""
    SELECT event_date, dau, likes, views, ctr, if(event_date = '2022-07-20', concat_ws(chr(10),
        'Date: ' || event_date, 'DAU: ' || dau, 'Likes: ' || likes, 'Views: ' || views,
        'CTR: ' || coalesce({format_decimal_sql("ctr", 3)}, '-')), NULL) AS digest
    FROM {_LAST_WEEK_KPIS}"""

FEED_CHART_SERIES = f"""
    SELECT event_date, metric, value
    FROM (FROM {_LAST_WEEK_KPIS}), LATERAL (VALUES
        ('dau', dau::DOUBLE), ('likes', likes), ('views', views), ('ctr', ctr))
        AS chart(metric, value)"""

_PRODUCT_SERIES_CTE = f"""
    {SERVICE_DAILY_METRICS_CTE},
    series AS (
        SELECT section, metric, event_date, value
        FROM (FROM days WHERE service = 'feed') f
        FULL JOIN (FROM days WHERE service = 'messages') m USING (event_date)
        LEFT JOIN ({AUDIENCE_SPLIT}) a USING (event_date),
        LATERAL (VALUES
            ('feed', 'feed_dau', f.dau::DOUBLE),
            ('feed', 'views_per_user', f.views_per_user),
            ('feed', 'ctr', f.ctr),
            ('feed', 'feed_stickiness', f.stickiness),
            ('messages', 'message_dau', m.dau),
            ('messages', 'messages_sent', m.signed_in_rows),
            ('messages', 'messages_per_user', m.signed_in_rows / nullif(m.dau, 0)),
            ('messages', 'message_stickiness', m.stickiness),
            ('audience', 'both_dau', a.both_ever),
            ('audience', 'feed_only_dau', a.feed_only_ever)) AS report(section, metric, value))"""

PERIOD_COMPARISON = f"""
    WITH {_PRODUCT_SERIES_CTE}
    SELECT s.event_date, s.metric, s.value, w.value AS week_ago, m.value AS month_ago
    FROM series s
    LEFT JOIN series w ON w.metric = s.metric AND w.event_date = s.event_date - 7
    LEFT JOIN series m ON m.metric = s.metric AND m.event_date = s.event_date - 30"""

PRODUCT_CHART_SERIES = f"""
    WITH {_PRODUCT_SERIES_CTE} FROM series WHERE event_date BETWEEN '2022-06-21' AND '2022-07-21'"""

_SNAPSHOT_CTE = f"""
    {_PRODUCT_SERIES_CTE},
    layout AS (
        SELECT section, unnest(metrics) AS metric FROM (VALUES
            ('feed', ['feed_dau', 'views_per_user', 'ctr', 'feed_stickiness']),
            ('messages',
                ['message_dau', 'messages_sent', 'messages_per_user', 'message_stickiness']),
            ('audience', ['both_dau', 'feed_only_dau'])) AS sections(section, metrics)),
    snapshot AS (
        SELECT section, metric, max(value) FILTER (event_date = '2022-07-21') AS latest,
            max(value) FILTER (event_date = '2022-07-15') AS week_ago,
            max(value) FILTER (event_date = '2022-06-21') AS month_ago
        FROM layout LEFT JOIN series USING (section, metric) GROUP BY ALL)"""

FULL_PRODUCT_REPORT = (
    f"WITH {_SNAPSHOT_CTE} SELECT metric, latest, week_ago, month_ago FROM snapshot"
)

PRODUCT_DIGEST_TEXTS = f"""
    WITH {_SNAPSHOT_CTE},
    lines AS (
        SELECT section, metric || ': ' || array_to_string([
            CASE WHEN figure IS NULL THEN '-'
                WHEN metric LIKE '%stickiness' THEN {format_decimal_sql("figure", 2)}
                WHEN metric LIKE '%per_user' OR metric = 'ctr' THEN {format_decimal_sql("figure", 3)}
                ELSE figure::BIGINT::VARCHAR END
            FOR figure IN [latest, week_ago, month_ago]], '/') AS line
        FROM snapshot)
    SELECT section, string_agg(line, chr(10) ORDER BY line) AS text FROM lines GROUP BY ALL"""
