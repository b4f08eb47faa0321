"""DuckDB reference SQL for seasonal baseline errors. The forecast is validated on holdout data."""

from pulsemill.plans.shared_sql import (
    RECENT_BUCKETS_FILTER,
    bucket_metrics_cte,
    unpivot_metrics_sql,
)

SEASONAL_BASELINE_ACCURACY = f"""
    WITH {bucket_metrics_cte(RECENT_BUCKETS_FILTER)},
    points AS (
        SELECT *, ts::TIME AS slot, date_diff('minute', TIMESTAMP '2022-07-07', ts) / 1440 AS x
        FROM {unpivot_metrics_sql("buckets")} WHERE value IS NOT NULL),
    training AS (FROM points WHERE ts < '2022-07-21'),
    lines AS (
        SELECT metric, regr_intercept(value, x) AS level, regr_slope(value, x) AS slope
        FROM training GROUP BY metric HAVING count(*) >= 2),
    slots AS (
        SELECT metric, slot, avg(value - level - slope * x) AS usual
        FROM training JOIN lines USING (metric) GROUP BY ALL),
    errors AS (
        SELECT metric, value, abs(value - level - slope * x - coalesce(usual, 0)) AS error
        FROM points JOIN lines USING (metric) LEFT JOIN slots USING (metric, slot)
        WHERE ts >= '2022-07-21')
    SELECT metric, count(*) AS points, avg(error) AS mae,
        avg(round(100 * error / nullif(value, 0), 2)) AS mape
    FROM errors GROUP BY ALL"""
