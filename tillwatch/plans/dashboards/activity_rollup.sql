SELECT bit_count(grouping(event_date, device, location))::INTEGER AS grouping_level,
       event_date, device, location, coalesce(sum(event_count), 0)::BIGINT AS event_count,
       count(DISTINCT user_id) AS users, avg(session_duration_seconds) AS avg_duration_seconds
FROM (SELECT *, window_start::DATE AS event_date FROM {current_activity_summary})
GROUP BY ROLLUP (event_date, device, location)
