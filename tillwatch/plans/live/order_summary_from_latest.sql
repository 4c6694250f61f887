SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       category, payment_method, sum(amount) AS total_revenue, count(*) AS order_count
FROM {orders_decoded}
LEFT JOIN (
    SELECT partition_id, max(msg_offset) AS skipped
    FROM order_messages
    WHERE broker_time < TIMESTAMP '2024-04-01 22:32:00'
    GROUP BY ALL
) USING (partition_id)
WHERE event_time IS NOT NULL AND (skipped IS NULL OR msg_offset > skipped)
GROUP BY ALL
