WITH placed AS {dated_orders}, grid AS (
    SELECT hour_start, unnest((SELECT list(DISTINCT category) FROM placed)) AS category
    FROM {order_hours}
), series AS (
    SELECT hour_start, grid.category, count(event_time) AS order_count,
           coalesce(sum(revenue), 0) AS revenue
    FROM grid
    LEFT JOIN placed
        ON date_trunc('hour', event_time) = hour_start
        AND placed.category IS NOT DISTINCT FROM grid.category
    GROUP BY ALL
)
SELECT *,
       sum(revenue) OVER (hours RANGE INTERVAL 23 HOUR PRECEDING) AS revenue_24h,
       sum(revenue) OVER (PARTITION BY category, hour_start::DATE ORDER BY hour_start)
           AS revenue_today,
       coalesce(sum(revenue) OVER (
           hours RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 168 HOUR PRECEDING
       ), 0) AS revenue_week_ago
FROM series
WINDOW hours AS (PARTITION BY category ORDER BY hour_start)
