WITH RECURSIVE taken AS {session_events}, visits AS {whole_sessions}, progress AS (
    SELECT session_id, 1 AS step_number, min(event_time) AS entered, min(event_time) AS reached
    FROM taken
    WHERE step = 1
    GROUP BY session_id
    UNION ALL
    SELECT session_id, step_number + 1, entered, min(event_time)
    FROM progress JOIN taken USING (session_id)
    WHERE step = step_number + 1 AND event_time >= reached
    GROUP BY ALL
), counted AS (
    SELECT device, step_number, count(reached) AS sessions,
           avg(epoch_us(reached) - epoch_us(entered)) / 1e6 AS avg_seconds
    FROM (SELECT session_id, device, unnest([1, 2, 3, 4, 5]) AS step_number FROM visits)
    LEFT JOIN progress USING (session_id, step_number)
    GROUP BY ALL
)
SELECT device, step_number,
       ['login', 'search', 'add_to_cart', 'checkout', 'logout'][step_number] AS step, sessions,
       sessions / nullif(first(sessions) OVER (PARTITION BY device ORDER BY step_number), 0)
           AS conversion,
       avg_seconds
FROM counted
