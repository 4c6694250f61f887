WITH kept AS (
    SELECT session_id, user_id, event_time, count(*) AS copies
    FROM {activity_decoded}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT *, event_time - lag(event_time) OVER earlier > INTERVAL 30 MINUTE AS after_gap
    FROM kept
    WINDOW earlier AS (PARTITION BY session_id, user_id ORDER BY event_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER so_far AS visit
    FROM gaps
    WINDOW so_far AS (PARTITION BY session_id, user_id ORDER BY event_time)
)
SELECT session_id, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       sum(copies)::BIGINT AS event_count,
       date_diff('second', min(event_time), max(event_time)) AS session_duration_seconds
FROM numbered
GROUP BY session_id, user_id, visit
HAVING max(event_time) + INTERVAL 30 MINUTE
    <= (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE FROM kept)
