SELECT batch_id, window_start, window_end, category, payment_method,
       sum(sum(amount)) OVER so_far AS total_revenue,
       (sum(count(*)) OVER so_far)::BIGINT AS order_count
FROM {orders_decoded}
JOIN {half_hour_batches} USING (partition_id, msg_offset)
WHERE topic = 'order' AND event_time IS NOT NULL
  AND (clock IS NULL OR window_end > clock - INTERVAL 10 MINUTE)
GROUP BY batch_id, window_start, window_end, category, payment_method
WINDOW so_far AS (PARTITION BY window_start, category, payment_method ORDER BY batch_id)
