SELECT window_start, window_end, user_id, device, location,
       sum(event_count)::BIGINT AS event_count,
       min(session_start) AS session_start, max(session_end) AS session_end,
       date_diff('second', min(session_start), max(session_end)) AS session_duration_seconds
FROM (FROM {activity_summary_backfill} UNION ALL FROM {activity_summary})
GROUP BY ALL
