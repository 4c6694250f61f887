SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end,
       category, device, count(*) AS view_count, count(DISTINCT user_id) AS viewers
FROM {views_decoded}
WHERE event_time IS NOT NULL
GROUP BY ALL
