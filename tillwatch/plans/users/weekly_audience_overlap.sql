WITH seen AS (
    SELECT 'activity' AS kind, user_id, event_time FROM activity_events
    UNION ALL SELECT 'view', user_id, event_time FROM view_events
    UNION ALL SELECT 'order', user_id, event_time FROM order_events
), flags AS (
    SELECT date_trunc('week', event_time)::DATE AS week_start, user_id,
           bool_or(kind = 'activity') AS was_active, bool_or(kind = 'view') AS viewed,
           bool_or(kind = 'order') AS ordered
    FROM seen
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, was_active, viewed, ordered, count(*) AS users FROM flags GROUP BY ALL
