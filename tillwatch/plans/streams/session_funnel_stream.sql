WITH visits AS (
    SELECT min(event_time) FILTER (event_type = 'login') AS login, list(event_type) AS types
    FROM {activity_decoded}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY session_id
)
SELECT time_bucket(INTERVAL 5 MINUTE, login) AS window_start, count(*) AS logged_in,
       count(*) FILTER (list_has_all(types, ['search'])) AS searched,
       count(*) FILTER (list_has_all(types, ['search', 'add_to_cart'])) AS carted,
       count(*) FILTER (list_has_all(types, ['search', 'add_to_cart', 'checkout'])) AS checked_out,
       count(*) FILTER (list_has_all(types, ['search', 'add_to_cart', 'checkout', 'logout']))
           AS logged_out
FROM visits
WHERE login IS NOT NULL
GROUP BY ALL
