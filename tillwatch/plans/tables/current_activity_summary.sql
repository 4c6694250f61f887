SELECT *, count(*) OVER log AS revisions
FROM activity_summary_log
WINDOW log AS (PARTITION BY window_start, window_end, user_id, device, location)
QUALIFY row_number() OVER (
    log ORDER BY event_count DESC, session_end DESC, session_start, session_duration_seconds DESC
) = 1
