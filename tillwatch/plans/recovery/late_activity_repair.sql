SELECT recount.*, coalesce(max(streamed.event_count), 0) AS streamed_count,
       if(count(streamed.event_count) = 0, 'inserted', 'updated') AS action
FROM {activity_summary} AS recount
LEFT JOIN {activity_revision_log} AS streamed
    ON recount.window_start = streamed.window_start
    AND recount.user_id IS NOT DISTINCT FROM streamed.user_id
    AND recount.device IS NOT DISTINCT FROM streamed.device
    AND recount.location IS NOT DISTINCT FROM streamed.location
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9
HAVING recount.event_count <> coalesce(max(streamed.event_count), 0)
