-- Each session's span and size, and the device of its first event.
SELECT session_id, min(event_time) AS started, max(event_time) AS ended, count(*) AS events,
       first(device ORDER BY event_time, device NULLS LAST) AS device
FROM {session_events}
GROUP BY session_id
