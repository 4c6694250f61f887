WITH credited AS (
    SELECT host, amount
    FROM (SELECT *, row_number() OVER () AS place FROM order_events) AS placed
    LEFT JOIN {outside_touches} AS touch
        ON touch.user_id = placed.user_id
        AND touch.event_time BETWEEN placed.event_time - INTERVAL 7 DAY AND placed.event_time
    QUALIFY row_number() OVER (PARTITION BY place ORDER BY touch.event_time DESC, host) = 1
)
SELECT host, count(*) AS order_count, sum(if(isfinite(amount), amount, 0)) AS revenue
FROM credited
GROUP BY ALL
