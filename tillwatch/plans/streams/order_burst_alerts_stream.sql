WITH placed AS (
    SELECT DISTINCT order_id, user_id, event_time
    FROM {orders_decoded}
    WHERE order_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT user_id, alert_time, count(*) AS recent_orders, min(event_time) AS burst_start
FROM (SELECT DISTINCT user_id, event_time AS alert_time FROM placed)
JOIN placed USING (user_id)
WHERE event_time > alert_time - INTERVAL 5 MINUTE AND event_time <= alert_time
GROUP BY ALL
HAVING count(*) >= 5
