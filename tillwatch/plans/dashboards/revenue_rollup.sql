SELECT grouping(category, payment_method)::INTEGER AS grouping_level, category, payment_method,
       sum(total_revenue) AS total_revenue, coalesce(sum(order_count), 0)::BIGINT AS order_count,
       sum(total_revenue) / nullif(sum(order_count), 0) AS avg_order_value
FROM {current_order_summary}
GROUP BY CUBE (category, payment_method)
