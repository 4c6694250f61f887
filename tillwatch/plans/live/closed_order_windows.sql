SELECT * EXCLUDE (last_batch_id, revisions)
FROM {order_summary_failed_write}
WHERE window_end <= (SELECT max(event_time) - INTERVAL 10 MINUTE FROM {orders_decoded})
