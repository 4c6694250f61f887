SELECT step.partition_id, step.msg_offset, step.user_id, step.event_time AS checkout_time,
       order_id, placed.event_time AS order_time, amount
FROM {activity_decoded} AS step
LEFT JOIN {orders_decoded} AS placed
    ON placed.user_id = step.user_id
    AND placed.event_time BETWEEN step.event_time AND step.event_time + INTERVAL 10 MINUTE
WHERE event_type = 'checkout' AND step.user_id IS NOT NULL AND step.event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY step.partition_id, step.msg_offset
    ORDER BY placed.event_time, placed.partition_id, placed.msg_offset
) = 1
