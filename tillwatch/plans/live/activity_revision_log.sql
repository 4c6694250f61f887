SELECT *, date_diff('second', session_start, session_end) AS session_duration_seconds
FROM (
    SELECT batch_id, window_start, window_end, user_id, device, location,
           (sum(count(*)) OVER so_far)::BIGINT AS event_count,
           min(min(event_time)) OVER so_far AS session_start,
           max(max(event_time)) OVER so_far AS session_end
    FROM {activity_decoded}
    JOIN {half_hour_batches} USING (partition_id, msg_offset)
    WHERE topic = 'activity' AND event_time IS NOT NULL
      AND (clock IS NULL OR window_end > clock - INTERVAL 2 MINUTE)
    GROUP BY batch_id, window_start, window_end, user_id, device, location
    WINDOW so_far AS (PARTITION BY window_start, user_id, device, location ORDER BY batch_id)
)
