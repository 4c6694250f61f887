WITH deliveries AS (
    SELECT 'order' AS topic, order_id AS id, broker_time,
           json_array(user_id, product_id, category, amount, payment_method, event_time) AS content
    FROM {orders_decoded} JOIN order_messages USING (partition_id, msg_offset)
    UNION ALL
    SELECT 'activity', event_id, broker_time,
           json_array(user_id, session_id, event_type, device, location, event_time)
    FROM {activity_decoded} JOIN activity_messages USING (partition_id, msg_offset)
    UNION ALL
    SELECT 'view', view_id, broker_time,
           json_array(user_id, product_id, category, device, referrer, event_time)
    FROM {views_decoded} JOIN view_messages USING (partition_id, msg_offset)
), per_id AS (
    SELECT topic, date_trunc('hour', min(broker_time)) AS hour_start, count(*) AS copies,
           count(DISTINCT content::VARCHAR) AS versions,
           (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6 AS seconds
    FROM deliveries
    WHERE id IS NOT NULL
    GROUP BY topic, id
)
SELECT topic, hour_start, count(*) AS events, sum(copies)::BIGINT AS messages,
       count(*) FILTER (copies > 1) AS repeated_events,
       count(*) FILTER (versions > 1) AS conflicting_events,
       max(seconds) AS longest_repeat_seconds
FROM per_id
GROUP BY ALL
