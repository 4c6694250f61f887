WITH versions AS (
    SELECT 'activity' AS kind, event_id AS id, event_time, true AS archived,
           user_id::VARCHAR AS user_id, session_id
    FROM activity_events
    UNION ALL SELECT 'activity', event_id, event_time, false, user_id, session_id
    FROM {activity_decoded}
    UNION ALL SELECT 'view', view_id, event_time, true, user_id::VARCHAR, NULL FROM view_events
    UNION ALL SELECT 'view', view_id, event_time, false, user_id, NULL FROM {views_decoded}
), kept AS (
    FROM versions
    WHERE id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY kind, id
        ORDER BY event_time DESC, archived DESC, user_id DESC NULLS LAST, session_id DESC NULLS LAST
    ) = 1
    UNION ALL BY NAME
    SELECT 'order' AS kind, event_time, user_id, amount FROM {order_archive_merge}
)
SELECT event_time::DATE AS event_date, count(*) FILTER (kind = 'order') AS order_count,
       sum(amount) AS total_revenue, count(DISTINCT user_id) FILTER (kind = 'order') AS buyers,
       count(*) FILTER (kind = 'activity') AS event_count, count(DISTINCT session_id) AS sessions,
       count(*) FILTER (kind = 'view') AS view_count, count(DISTINCT user_id) AS visitors
FROM kept
GROUP BY ALL
