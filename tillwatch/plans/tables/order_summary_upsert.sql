SELECT window_start, window_end, category, payment_method,
       sum(total_revenue) AS total_revenue, sum(order_count)::BIGINT AS order_count
FROM (FROM {order_summary_backfill} UNION ALL FROM {order_summary})
GROUP BY ALL
