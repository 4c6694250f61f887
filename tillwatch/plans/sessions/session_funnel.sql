WITH taken AS (
    SELECT list(event_type) AS types FROM activity_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
), steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step_number,
           ['login', 'search', 'add_to_cart', 'checkout', 'logout'] AS names
), counted AS (
    SELECT step_number, names[step_number] AS step,
           (SELECT count(*) FROM taken WHERE list_has_all(types, names[:step_number])) AS sessions
    FROM steps
)
SELECT *, sessions / nullif(first(sessions) OVER (ORDER BY step_number), 0) AS conversion,
       sessions / nullif(lag(sessions) OVER (ORDER BY step_number), 0) AS step_conversion
FROM counted
