-- The archived activity that has a session and a time, with each step's number.
SELECT *,
       list_position(['login', 'search', 'add_to_cart', 'checkout', 'logout'], event_type) AS step
FROM activity_events
WHERE session_id IS NOT NULL AND event_time IS NOT NULL
