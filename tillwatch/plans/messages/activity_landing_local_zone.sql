WITH landed AS (
    SELECT session_id,
           if(lacks_offset, timezone('UTC', timezone('Asia/Kolkata', event_time)), event_time)
               AS utc
    FROM {received_activity}
    WHERE event_time IS NOT NULL
)
SELECT utc::DATE AS event_date, hour(utc)::INTEGER AS event_hour, count(*) AS event_count,
       count(DISTINCT session_id) AS sessions, min(utc) AS first_event, max(utc) AS last_event
FROM landed
GROUP BY ALL
