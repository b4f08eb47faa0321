"""DuckDB SQL fragments shared by the reference queries.

The reference queries favour the most direct formulation over performance: they use all-pairs
joins, count distinct users over each window and integrate densities numerically.
"""

ACTION_COUNTS = """
    count(*) FILTER (action = 'like') AS likes, count(*) FILTER (action = 'view') AS views"""

# Lateral join that unpivots the os, gender and age columns into one row per dimension.
UNPIVOT_SEGMENTS = """
    LATERAL (VALUES ('os', os), ('gender', gender::VARCHAR), ('age', age::VARCHAR))
        AS segment(dimension, dimension_value)"""

LATEST_FIRST = (
    "event_time DESC, age DESC NULLS LAST, gender DESC NULLS LAST, os DESC NULLS LAST"
)

QUARTER_HOUR = """
    date_trunc('hour', event_time) + INTERVAL 15 MINUTE * (minute(event_time) // 15)"""

# Double-exponential quadrature nodes and weights for integrals from 0 to infinity.
_QUADRATURE = """(
    SELECT exp(pi() / 2 * sinh(i / 64)) AS beyond, beyond * pi() / 2 * cosh(i / 64) / 64 AS weight
    FROM range(-280, 281) AS steps(i))"""


def normal_p_value_sql(z_score: str) -> str:
    """Build SQL for the two-sided standard normal p-value of a non-negative z-score expression."""
    return f"""(
        SELECT 2 * sum(weight * exp(-pow({z_score} + beyond, 2) / 2)) / sqrt(2 * pi())
        FROM {_QUADRATURE})"""


def welch_cte(keys: str) -> str:
    """Build the ``welch`` t-test CTE from ``wanted`` (keys) and ``observed`` (keys, treated, value)."""
    join_condition = " AND ".join(
        f"w.{k} IS NOT DISTINCT FROM o.{k}" for k in keys.split(", ")
    )
    return f"""
    moments AS (
        SELECT w.*,
            count(value) FILTER (NOT treated) AS n_control,
            count(value) FILTER (treated) AS n_treatment,
            avg(value) FILTER (NOT treated) AS mean_control,
            avg(value) FILTER (treated) AS mean_treatment,
            var_samp(value) FILTER (NOT treated) / n_control AS a,
            var_samp(value) FILTER (treated) / n_treatment AS b
        FROM wanted w LEFT JOIN observed o ON {join_condition}
        GROUP BY {", ".join(f"w.{k}" for k in keys.split(", "))}),
    statistics AS (
        SELECT *, mean_treatment - mean_control AS effect,
            (mean_control - mean_treatment) / sqrt(nullif(a + b, 0)) AS t,
            pow(nullif(a + b, 0), 2) / (a * a / (n_control - 1) + b * b / (n_treatment - 1)) AS df
        FROM moments),
    welch AS (
        SELECT *, (
            SELECT 2 * sum(weight * pow(1 + pow(abs(t) + beyond, 2) / df, -(df + 1) / 2))
            FROM {_QUADRATURE}
        ) * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi()) AS p_value
        FROM statistics)"""


def mann_whitney(key: str) -> str:
    """Build the ``mann_whitney`` CTE from ``wanted`` and ``observed`` by pairwise comparison."""
    return f"""
    levels AS (
        SELECT {key}, round(value, 12) AS level, count(*) FILTER (NOT treated) AS control,
            count(*) FILTER (treated) AS treatment, count(*) AS tied
        FROM observed WHERE value IS NOT NULL GROUP BY ALL),
    duels AS (
        SELECT {key}, sum(c.control * t.treatment * (1 + sign(c.level - t.level)) / 2) AS wins
        FROM levels c JOIN levels t USING ({key}) GROUP BY ALL),
    sizes AS (
        SELECT {key}, coalesce(sum(control), 0)::BIGINT AS n_control,
            coalesce(sum(treatment), 0)::BIGINT AS n_treatment,
            sum(tied) AS n, sum(pow(tied, 3) - tied) AS ties, count(level) AS levels
        FROM wanted LEFT JOIN levels USING ({key}) GROUP BY ALL),
    scores AS (
        SELECT *, nullif(n_control * n_treatment, 0) AS pairs, if(pairs > 0, wins, NULL) AS u,
            if(levels > 1, greatest(abs(u - pairs / 2) - 0.5, 0)
                / sqrt(pairs / 12 * (n + 1 - ties / (n * (n - 1)))), NULL) AS z
        FROM sizes LEFT JOIN duels USING ({key})),
    mann_whitney AS (SELECT *, {normal_p_value_sql("z")} AS p_value FROM scores)"""


def bucket_metrics_cte(condition: str, cte_name: str = "buckets") -> str:
    """Build a CTE of the six metrics per 15-minute bucket with matching rows in both logs."""
    return f"""
    {cte_name} AS (
        SELECT ts, feed_users, likes, views, likes / nullif(views, 0) AS ctr,
            message_users, messages_sent
        FROM (
            SELECT {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS feed_users, {ACTION_COUNTS}
            FROM feed_actions WHERE {condition} GROUP BY ALL)
        JOIN (
            SELECT {QUARTER_HOUR} AS ts, count(DISTINCT user_id) AS message_users,
                count(user_id) AS messages_sent
            FROM message_actions WHERE {condition} GROUP BY ALL) USING (ts))"""


def unpivot_metrics_sql(table: str) -> str:
    """Build a subquery that unpivots the six metrics into ``metric``, ``ts`` and ``value``."""
    metrics = ["feed_users", "likes", "views", "ctr", "message_users", "messages_sent"]
    columns = ", ".join(metrics)
    return f"(SELECT unnest({metrics}) AS metric, ts, unnest([{columns}]) AS value FROM {table})"


def gaps(series: str, baseline: str) -> str:
    """Build the ``gaps`` CTE, which compares ``series`` with ``baseline`` 24 hours earlier."""
    return f"""
    gaps AS (
        SELECT now.metric, now.ts, now.value, ago.value AS day_ago_value,
            1 - if(now.value < ago.value, now.value / ago.value, ago.value / nullif(now.value, 0))
                AS diff,
            coalesce(diff - 0.3 > 1e-9, false)::INTEGER AS is_alert
        FROM {series} now
        LEFT JOIN {baseline} ago ON ago.metric = now.metric AND ago.ts = now.ts - INTERVAL 1 DAY)"""


CLOSED_BUCKETS_FILTER = "event_time < TIMESTAMP '2022-07-21 19:00'"
RECENT_BUCKETS_FILTER = (
    f"event_time >= TIMESTAMP '2022-07-07' AND {CLOSED_BUCKETS_FILTER}"
)
