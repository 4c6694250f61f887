-- The distinct views that an outside site sent, with that site's host.
SELECT DISTINCT user_id, event_time,
       translate(
           regexp_extract(referrer, '^[hH][tT][tT][pP][sS]?://([^/:?#]*)', 1),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
       ) AS host
FROM view_events
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND host NOT IN ('', 'shop.example')
