SELECT session_id, user_id, count(*) AS event_count,
       min(event_time) AS session_start, max(event_time) AS session_end,
       date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds,
       count(DISTINCT time_bucket(INTERVAL 5 MINUTE, event_time)) AS windows_touched
FROM {session_events}
GROUP BY ALL
