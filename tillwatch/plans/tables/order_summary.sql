SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       category, payment_method, sum(amount) AS total_revenue, count(*) AS order_count
FROM {orders_decoded}
WHERE event_time IS NOT NULL
GROUP BY ALL
