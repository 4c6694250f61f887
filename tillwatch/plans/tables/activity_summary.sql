SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       user_id, device, location, count(*) AS event_count,
       min(event_time) AS session_start, max(event_time) AS session_end,
       date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds
FROM {activity_decoded}
WHERE event_time IS NOT NULL
GROUP BY ALL
