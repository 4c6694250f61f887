WITH carts AS (
    SELECT session_id, min(user_id) AS user_id, max(event_time) AS cart_time
    FROM activity_events
    WHERE event_type = 'add_to_cart' AND session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY session_id
), unpaid AS (
    SELECT cart_time, (
        SELECT min(o.event_time) FROM order_events AS o
        WHERE o.user_id = c.user_id
          AND o.event_time BETWEEN cart_time AND cart_time + INTERVAL 24 HOUR
    ) AS order_time
    FROM carts AS c
    WHERE NOT EXISTS (
        FROM activity_events AS a
        WHERE a.session_id = c.session_id AND a.event_type = 'checkout'
          AND a.event_time >= cart_time
    )
)
SELECT cart_time::DATE AS cart_date, count(*) AS abandoned_carts,
       count(order_time) AS recovered_carts, count(order_time) / count(*) AS recovery_rate,
       avg((epoch_us(order_time) - epoch_us(cart_time)) / 1e6) AS avg_seconds_to_order
FROM unpaid
GROUP BY ALL
