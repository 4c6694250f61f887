WITH messages AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
           broker_time < TIMESTAMP '2024-04-02 00:02:00' AS in_first_run
    FROM {received_activity}
    WHERE event_time IS NOT NULL
), stopped AS (
    SELECT max(event_time) - INTERVAL 2 MINUTE FROM messages WHERE in_first_run
)
SELECT window_end - INTERVAL 5 MINUTE AS window_start, window_end, user_id, device, location,
       count(*) AS event_count, min(event_time) AS session_start, max(event_time) AS session_end,
       date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds
FROM messages
WHERE in_first_run OR (window_end <= (FROM stopped)) IS NOT TRUE
GROUP BY ALL
