WITH runs AS (
    SELECT *, (broker_time < TIMESTAMP '2024-04-02 00:02:00')::INTEGER AS in_first,
           coalesce(
               msg_offset > max(msg_offset) FILTER (broker_time < TIMESTAMP '2024-04-02 00:03:00')
                   OVER (PARTITION BY partition_id),
               true
           )::INTEGER AS in_second
    FROM {received_orders}
)
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       category, payment_method, sum(amount * (in_first + in_second)) AS total_revenue,
       sum(in_first + in_second)::BIGINT AS order_count,
       sum(in_first)::BIGINT AS first_run_count, sum(in_second)::BIGINT AS second_run_count
FROM runs
WHERE event_time IS NOT NULL AND in_first + in_second > 0
GROUP BY ALL
