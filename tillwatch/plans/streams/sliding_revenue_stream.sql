SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, category,
       count(*) AS order_count, sum(amount) AS total_revenue, avg(amount) AS avg_amount,
       max(amount) AS max_amount
FROM (
    SELECT category, amount,
           time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(unnest([0, 5, 10]))
               AS window_start
    FROM {orders_decoded}
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
