SELECT partition_id, msg_offset, batch_id, order_id, amount, event_time, window_end,
       clock - INTERVAL 10 MINUTE AS watermark
FROM {orders_decoded}
JOIN {half_hour_batches} USING (partition_id, msg_offset)
WHERE topic = 'order' AND window_end <= clock - INTERVAL 10 MINUTE
