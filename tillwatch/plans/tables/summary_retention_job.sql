WITH windows AS (
    SELECT 'order' AS summary, order_count AS count, * FROM {current_order_summary}
    UNION ALL BY NAME
    SELECT 'activity' AS summary, event_count AS count, * FROM {current_activity_summary}
)
SELECT summary, if(is_old, 'day', 'window') AS grain,
       if(is_old, window_start::DATE::TIMESTAMP, window_start) AS period_start,
       if(is_old, window_start::DATE + INTERVAL 1 DAY, window_end) AS period_end,
       category, payment_method, user_id, device, location,
       count(*) AS group_count, sum(count)::BIGINT AS total_count,
       sum(total_revenue) AS total_revenue, sum(session_duration_seconds)::BIGINT AS active_seconds
FROM (SELECT *, window_start < DATE '2024-01-29' AS is_old FROM windows)
GROUP BY ALL
