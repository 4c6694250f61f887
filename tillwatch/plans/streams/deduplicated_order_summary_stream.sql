WITH counted AS (
    SELECT * FROM {received_orders}
    WHERE event_time IS NOT NULL
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY order_id ORDER BY broker_time, partition_id, msg_offset
    ) = 1
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       category, payment_method, sum(amount) AS total_revenue, count(*) AS order_count
FROM counted
GROUP BY ALL
