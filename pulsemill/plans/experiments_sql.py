"""DuckDB reference SQL for per-user experiment metrics and statistical tests."""

from pulsemill.plans.shared_sql import (
    ACTION_COUNTS,
    UNPIVOT_SEGMENTS,
    LATEST_FIRST,
    mann_whitney,
    normal_p_value_sql,
    welch_cte,
)

_ENROLLED_CTE = """
    enrolled AS (
        SELECT *, event_time::DATE AS event_date FROM feed_actions
        WHERE exp_group IS NOT NULL AND user_id IS NOT NULL)"""

_UNITS_CTE = f"""
    {_ENROLLED_CTE},
    week AS (FROM enrolled WHERE event_date BETWEEN '2022-07-13' AND '2022-07-19'),
    counts AS (SELECT exp_group, user_id, {ACTION_COUNTS} FROM week GROUP BY ALL),
    units AS (
        SELECT *, likes / nullif(views, 0) AS ctr,
            sum(likes) OVER arm / nullif(sum(views) OVER arm, 0) AS arm_ctr,
            (likes + 5 * arm_ctr) / (views + 5) AS smoothed_ctr
        FROM counts WINDOW arm AS (PARTITION BY exp_group)),
    pairs AS (FROM (VALUES (0, 3), (1, 2)) AS pairs(control_group, treatment_group)),
    sides AS (
        SELECT *, control_group AS exp_group, false AS treated FROM pairs
        UNION ALL SELECT *, treatment_group, true FROM pairs)"""

PLAN_UNITS_CTE = f"""
    {_ENROLLED_CTE},
    plan_units AS (
        SELECT plan_id, treated, user_id, {ACTION_COUNTS}, likes / nullif(views, 0) AS ctr
        FROM (
            SELECT *, control_group AS exp_group, false AS treated FROM experiment_plans
            UNION ALL SELECT *, treatment_group, true FROM experiment_plans)
        JOIN enrolled USING (exp_group)
        WHERE event_date >= start_date AND (end_date IS NULL OR event_date <= end_date)
        GROUP BY plan_id, treated, user_id)"""

_PAIR_COLUMNS = "control_group, treatment_group"
_TEST_COLUMNS = "n_control, n_treatment, effect, t, df, p_value"
_RATIO_METRICS = "unnest(['ctr', 'linearized_likes']) AS metric"
_RATIO_VALUES = f"SELECT *, {_RATIO_METRICS}, unnest([ctr, linearized_likes]) AS value"

# The five prime constants from the XXH64 specification.
_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _user_hash_sql(relation: str) -> str:
    """Build SQL that adds ``h``, the XXH64 hash (seed 0) of ``user_id``, one subquery per step."""
    p1, p2, p3, p4, p5, modulus = (
        f"{number}::UHUGEINT" for number in (*_XXH64_PRIMES, 2**64)
    )
    steps = (
        f"h * {p2}",
        "(h << 31) | (h >> 33)",
        f"xor(h * {p1}, {p5} + 8)",
        "(h << 27) | (h >> 37)",
        f"h * {p1} + {p4}",
        f"xor(h, h >> 33) * {p2}",
        f"xor(h, h >> 29) * {p3}",
        "xor(h, h >> 32)",
    )
    query = f"SELECT *, ((user_id::HUGEINT + {2**64}) % {2**64})::UHUGEINT AS h FROM {relation}"
    for step in steps:
        query = f"SELECT * REPLACE (({step}) % {modulus} AS h) FROM ({query})"
    return f"({query})"


def _linearized_cte(relation: str, keys: str) -> str:
    return f"""
    linearized AS (
        SELECT *, sum(likes) FILTER (NOT treated) OVER test
                / nullif(sum(views) FILTER (NOT treated) OVER test, 0) AS control_ctr,
            likes - control_ctr * views AS linearized_likes
        FROM {relation} WINDOW test AS (PARTITION BY {keys}))"""


def _histogram_sql(relation: str, metrics: list[str], count_alias: str) -> str:
    return f"""
    SELECT metric, exp_group,
        if(hi = lo, 0, least(floor(15 * (value - lo) / (hi - lo) + 1e-9), 14))::INTEGER AS bin,
        count(*) AS {count_alias}, lo, hi
    FROM (
        SELECT *, min(value) OVER chart AS lo, max(value) OVER chart AS hi
        FROM (
            SELECT exp_group, unnest({metrics}) AS metric, unnest([{", ".join(metrics)}]) AS value
            FROM {relation} WHERE exp_group IN (1, 2))
        WHERE value IS NOT NULL WINDOW chart AS (PARTITION BY metric))
    GROUP BY ALL"""


_LINEARIZED_CTE = _linearized_cte("units JOIN sides USING (exp_group)", _PAIR_COLUMNS)

_BUCKETS_CTE = f"""
    buckets AS (
        SELECT exp_group, (h % 50)::INTEGER AS bucket, count(*) AS users,
            sum(likes) / nullif(sum(views), 0) AS bucket_ctr,
            list(ctr ORDER BY ctr NULLS LAST)[9 * count(ctr) // 10 + 1] AS ctr_quantile
        FROM {_user_hash_sql("units")} GROUP BY ALL)"""

EXPERIMENT_UNITS = (
    f"WITH {_UNITS_CTE} SELECT exp_group, user_id, likes, views, ctr FROM units"
)

ARM_SUMMARY = f"""
    WITH {_UNITS_CTE}
    SELECT exp_group, count(*) AS users, count(ctr) AS users_with_ctr, sum(likes)::BIGINT AS likes,
        sum(views)::BIGINT AS views, any_value(arm_ctr) AS pooled_ctr, avg(ctr) AS mean_ctr,
        var_samp(ctr) AS var_ctr
    FROM units GROUP BY ALL"""

SMOOTHED_USER_CTR = f"""
    WITH {_UNITS_CTE} SELECT exp_group, user_id, ctr, arm_ctr, smoothed_ctr FROM units"""

LINEARIZED_USER_LIKES = f"""
    WITH {_UNITS_CTE}, {_LINEARIZED_CTE}
    SELECT exp_group, user_id, control_group, likes, views, control_ctr, linearized_likes
    FROM linearized"""

BUCKET_METRICS = f"WITH {_UNITS_CTE}, {_BUCKETS_CTE} FROM buckets"

USER_METRIC_HISTOGRAMS = f"""
    WITH {_UNITS_CTE}, {_LINEARIZED_CTE}
    {_histogram_sql("linearized", ["ctr", "smoothed_ctr", "linearized_likes"], "users")}"""

BUCKET_HISTOGRAMS = f"""
    WITH {_UNITS_CTE}, {_BUCKETS_CTE} {_histogram_sql("buckets", ["bucket_ctr", "ctr_quantile"], "buckets")}"""

AB_TEST_REPORT = f"""
    WITH {_UNITS_CTE}, {_BUCKETS_CTE},
    wanted AS (SELECT unnest(['ctr', 'smoothed_ctr', 'bucket_ctr']) AS metric),
    observed AS (
        SELECT metric, exp_group = 2 AS treated, value FROM (
            SELECT 'ctr' AS metric, exp_group, ctr AS value FROM units
            UNION ALL SELECT 'smoothed_ctr', exp_group, smoothed_ctr FROM units
            UNION ALL SELECT 'bucket_ctr', exp_group, bucket_ctr FROM buckets)
        WHERE exp_group IN (1, 2)),
    {welch_cte("metric")}, {mann_whitney("metric")}
    SELECT metric, w.n_control, w.n_treatment, t, w.p_value AS t_p, u, m.p_value AS u_p
    FROM welch w JOIN mann_whitney m USING (metric)"""

LINEARIZED_LIKES_REPORT = f"""
    WITH {_UNITS_CTE}, {_LINEARIZED_CTE},
    wanted AS (SELECT *, {_RATIO_METRICS} FROM pairs),
    observed AS ({_RATIO_VALUES} FROM linearized),
    {welch_cte(f"{_PAIR_COLUMNS}, metric")}
    SELECT {_PAIR_COLUMNS}, metric, {_TEST_COLUMNS} FROM welch"""

EXPERIMENT_SEGMENT_EFFECTS = f"""
    WITH {_UNITS_CTE},
    last_rows AS (
        FROM week
        QUALIFY row_number() OVER (PARTITION BY exp_group, user_id ORDER BY {LATEST_FIRST}) = 1),
    observed AS (
        SELECT dimension, dimension_value, exp_group = 2 AS treated, ctr AS value
        FROM units JOIN last_rows USING (exp_group, user_id), {UNPIVOT_SEGMENTS}
        WHERE exp_group IN (1, 2) AND ctr IS NOT NULL),
    wanted AS (SELECT DISTINCT dimension, dimension_value FROM observed),
    {welch_cte("dimension, dimension_value")}
    SELECT dimension, dimension_value, {_TEST_COLUMNS} FROM welch"""

EXPERIMENT_DAILY_PROGRESS = f"""
    WITH {_UNITS_CTE},
    dates AS (SELECT DATE '2022-07-13' + n::INTEGER AS through_date FROM range(7) AS days(n)),
    so_far AS (
        SELECT through_date, exp_group, user_id, {ACTION_COUNTS}
        FROM week JOIN dates ON event_date <= through_date GROUP BY ALL),
    {_linearized_cte("so_far JOIN sides USING (exp_group)", f"{_PAIR_COLUMNS}, through_date")},
    wanted AS (SELECT *, unnest((SELECT list(through_date) FROM dates)) AS through_date FROM pairs),
    observed AS (SELECT *, linearized_likes AS value FROM linearized),
    {welch_cte(f"{_PAIR_COLUMNS}, through_date")}
    SELECT {_PAIR_COLUMNS}, through_date, {_TEST_COLUMNS} FROM welch"""

EXPERIMENT_MESSAGE_GUARDRAIL = f"""
    WITH {_UNITS_CTE},
    wanted AS (FROM pairs),
    observed AS (
        SELECT *, (
            SELECT count(*) FROM message_actions m
            WHERE m.user_id = u.user_id AND event_time::DATE BETWEEN '2022-07-13' AND '2022-07-19'
        ) AS value
        FROM units u JOIN sides USING (exp_group)),
    {welch_cte(_PAIR_COLUMNS)}
    SELECT {_PAIR_COLUMNS}, n_control, n_treatment, mean_control, mean_treatment, t, df, p_value
    FROM welch"""

EXPERIMENT_BEFORE_AFTER = f"""
    WITH {_UNITS_CTE},
    earlier AS (
        SELECT exp_group, user_id, {ACTION_COUNTS} FROM enrolled
        WHERE event_date BETWEEN '2022-07-06' AND '2022-07-12' GROUP BY ALL),
    wanted AS (FROM pairs),
    observed AS (
        SELECT {_PAIR_COLUMNS}, treated, ctr - earlier.likes / nullif(earlier.views, 0) AS value
        FROM units JOIN earlier USING (exp_group, user_id) JOIN sides USING (exp_group)),
    {welch_cte(_PAIR_COLUMNS)}
    SELECT {_PAIR_COLUMNS}, {_TEST_COLUMNS} FROM welch"""

PLANNED_WELCH_TESTS = f"""
    WITH {PLAN_UNITS_CTE}, {_linearized_cte("plan_units", "plan_id")},
    wanted AS (SELECT plan_id, {_RATIO_METRICS} FROM experiment_plans),
    observed AS ({_RATIO_VALUES} FROM linearized),
    {welch_cte("plan_id, metric")}
    SELECT plan_id, metric, {_TEST_COLUMNS} FROM welch"""

PLANNED_MANN_WHITNEY_TESTS = f"""
    WITH {PLAN_UNITS_CTE},
    wanted AS (SELECT plan_id FROM experiment_plans),
    observed AS (SELECT *, ctr AS value FROM plan_units),
    {mann_whitney("plan_id")}
    SELECT plan_id, n_control, n_treatment, u, p_value FROM mann_whitney"""

PLANNED_SPLIT_AUDIT = f"""
    WITH {PLAN_UNITS_CTE}
    SELECT *, {normal_p_value_sql("sqrt(chi_square)")} AS p_value FROM (
        SELECT plan_id, count(*) FILTER (NOT treated) AS n_control,
            count(*) FILTER (treated) AS n_treatment,
            count(user_id) - count(DISTINCT user_id) AS n_both,
            pow(n_control - n_treatment, 2) / nullif(n_control + n_treatment, 0) AS chi_square
        FROM experiment_plans LEFT JOIN plan_units USING (plan_id) GROUP BY plan_id)"""

MESSAGE_CIRCLES = """
    WITH RECURSIVE mutual AS (
        SELECT user_id, receiver_id FROM message_actions WHERE user_id <> receiver_id
        INTERSECT SELECT receiver_id, user_id FROM message_actions),
    reached(user_id, circle_id) USING KEY (user_id) AS (
        SELECT DISTINCT user_id, user_id FROM mutual
        UNION ALL
        SELECT mutual.receiver_id, min(changed.circle_id)
        FROM reached changed
        JOIN mutual ON mutual.user_id = changed.user_id
        JOIN recurring.reached held ON held.user_id = mutual.receiver_id
        WHERE changed.circle_id < held.circle_id GROUP BY mutual.receiver_id)
    SELECT user_id, links, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size
    FROM reached
    JOIN (SELECT user_id, count(*) AS links FROM mutual GROUP BY ALL) USING (user_id)"""

EXPERIMENT_DURATION_PLAN = f"""
    WITH {_ENROLLED_CTE},
    durations AS (SELECT n::INTEGER AS duration_days FROM range(1, 43) AS steps(n)),
    users AS (
        SELECT duration_days, user_id, {ACTION_COUNTS} FROM enrolled, durations
        WHERE exp_group BETWEEN 0 AND 3
            AND DATE '2022-07-12' - event_date BETWEEN 0 AND duration_days - 1
        GROUP BY ALL),
    rated AS (
        SELECT *, likes / nullif(views, 0) AS ctr,
            likes - sum(likes) OVER w / nullif(sum(views) OVER w, 0) * views AS linearized_likes
        FROM users WINDOW w AS (PARTITION BY duration_days))
    SELECT metric, duration_days, count(value) AS n, var_samp(value) AS variance,
        2.801585 * sqrt(8 * variance / n) AS mde,
        100 * mde / nullif(if(metric = 'ctr', avg(value), avg(likes)), 0) AS mde_pct
    FROM (SELECT *, {_RATIO_METRICS} FROM durations)
    LEFT JOIN ({_RATIO_VALUES} FROM rated) USING (metric, duration_days)
    GROUP BY metric, duration_days"""
