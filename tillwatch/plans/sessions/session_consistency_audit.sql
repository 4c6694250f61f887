WITH firsts AS (
    SELECT session_id, step, min(event_time) AS taken FROM {session_events} GROUP BY ALL
), disordered AS (
    SELECT session_id
    FROM firsts AS early JOIN firsts AS late USING (session_id)
    WHERE early.step < late.step AND late.taken < early.taken
), visits AS (
    SELECT session_id, count(DISTINCT user_id) AS users, count(DISTINCT device) AS devices,
           count(DISTINCT location) AS locations, session_id IN (FROM disordered) AS out_of_order
    FROM activity_events
    WHERE session_id IS NOT NULL
    GROUP BY session_id
)
SELECT * FROM visits WHERE users > 1 OR devices > 1 OR locations > 1 OR out_of_order
