WITH versions AS (
    SELECT order_id, user_id::VARCHAR AS user_id, product_id::VARCHAR AS product_id, category,
           amount, payment_method, event_time, 'archive' AS origin
    FROM order_events
    UNION ALL
    SELECT order_id, user_id, product_id, category, amount, payment_method, event_time, 'topic'
    FROM {orders_decoded}
)
SELECT *
FROM versions
WHERE order_id IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY event_time DESC, origin, amount DESC NULLS LAST, user_id DESC NULLS LAST,
             product_id DESC NULLS LAST, category DESC NULLS LAST, payment_method DESC NULLS LAST
) = 1
