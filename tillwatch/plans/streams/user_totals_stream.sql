SELECT user_id, count(*) AS order_count, sum(amount) AS total_revenue,
       min(event_time) AS first_order, max(event_time) AS last_order,
       last(payment_method ORDER BY event_time, partition_id, msg_offset) AS last_payment_method
FROM {orders_decoded}
WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
