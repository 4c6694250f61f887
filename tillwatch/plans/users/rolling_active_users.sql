WITH active AS (
    SELECT DISTINCT user_id, event_time::DATE AS seen,
           min(event_time::DATE) OVER (PARTITION BY user_id) AS first_seen
    FROM activity_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), counted AS (
    SELECT event_date,
           count(DISTINCT user_id) FILTER (first_seen = event_date) AS new_users,
           count(DISTINCT user_id) FILTER (seen = event_date) AS users_1d,
           count(DISTINCT user_id) FILTER (seen > event_date - 7) AS users_7d,
           count(DISTINCT user_id) AS users_28d
    FROM (SELECT DISTINCT seen AS event_date FROM active)
    JOIN active ON seen BETWEEN event_date - 27 AND event_date
    GROUP BY event_date
)
SELECT *, users_1d / users_28d AS stickiness FROM counted
