WITH kept AS (
    SELECT * FROM {activity_decoded}
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
      AND event_type IN ('add_to_cart', 'checkout')
), carts AS (
    SELECT session_id, event_time AS cart_time, event_time + INTERVAL 30 MINUTE AS alert_time,
           min(user_id) AS user_id
    FROM kept
    WHERE event_type = 'add_to_cart'
    GROUP BY ALL
)
SELECT *
FROM carts
WHERE alert_time < (SELECT date_trunc('millisecond', max(event_time)) - INTERVAL 2 MINUTE FROM kept)
  AND NOT EXISTS (
      FROM kept
      WHERE kept.session_id = carts.session_id AND event_time BETWEEN cart_time AND alert_time
        AND (event_type = 'checkout' OR event_time > cart_time)
  )
