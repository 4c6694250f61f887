WITH messages AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
           broker_time < TIMESTAMP '2024-04-02 00:00:00' AS in_first_run
    FROM {received_orders}
    WHERE event_time IS NOT NULL
), stopped AS (
    SELECT max(event_time) - INTERVAL 10 MINUTE FROM messages WHERE in_first_run
)
SELECT window_end - INTERVAL 5 MINUTE AS window_start, window_end, category, payment_method,
       sum(amount) AS total_revenue, count(*) AS order_count
FROM messages
WHERE in_first_run OR (window_end <= (FROM stopped)) IS NOT TRUE
GROUP BY ALL
