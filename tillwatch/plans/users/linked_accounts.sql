WITH RECURSIVE visits AS (
    SELECT DISTINCT session_id, user_id FROM activity_events WHERE user_id IS NOT NULL
), links AS (
    SELECT DISTINCT own.user_id AS near, other.user_id AS far
    FROM visits AS own JOIN visits AS other USING (session_id)
), reachable AS (
    SELECT user_id, user_id AS near FROM visits
    UNION
    SELECT user_id, far FROM reachable JOIN links USING (near)
)
SELECT user_id, min(near) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
