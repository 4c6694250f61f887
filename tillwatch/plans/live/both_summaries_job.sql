SELECT window_start, window_end,
       coalesce(sum(order_count), 0)::BIGINT AS order_count, sum(total_revenue) AS total_revenue,
       coalesce(sum(event_count), 0)::BIGINT AS event_count,
       count(DISTINCT user_id) AS active_users
FROM (FROM {order_summary} UNION ALL BY NAME FROM {activity_summary})
GROUP BY ALL
