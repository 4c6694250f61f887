WITH credited AS (
    SELECT seen.event_time IS NOT NULL AS matched, device, location, amount
    FROM (SELECT *, row_number() OVER () AS place FROM order_events) AS placed
    LEFT JOIN activity_events AS seen
        ON seen.user_id = placed.user_id
        AND seen.event_time BETWEEN placed.event_time - INTERVAL 30 MINUTE AND placed.event_time
    QUALIFY row_number() OVER (
        PARTITION BY place ORDER BY seen.event_time DESC, device NULLS LAST, location NULLS LAST
    ) = 1
)
SELECT matched, device, location, count(*) AS order_count,
       sum(if(isfinite(amount), amount, 0)) AS revenue
FROM credited
GROUP BY ALL
