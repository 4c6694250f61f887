WITH cells AS (
    SELECT 'order' AS kind, event_time,
           unnest(['order_id', 'user_id', 'product_id', 'category', 'amount', 'payment_method'])
               AS field_name,
           unnest([order_id, user_id::VARCHAR, product_id::VARCHAR, category, amount::VARCHAR,
                   payment_method]) AS value
    FROM order_events
    UNION ALL
    SELECT 'activity', event_time,
           unnest(['event_id', 'user_id', 'session_id', 'event_type', 'device', 'location']),
           unnest([event_id, user_id::VARCHAR, session_id, event_type, device, location])
    FROM activity_events
    UNION ALL
    SELECT 'view', event_time,
           unnest(['view_id', 'user_id', 'product_id', 'category', 'device', 'referrer']),
           unnest([view_id, user_id::VARCHAR, product_id::VARCHAR, category, device, referrer])
    FROM view_events
)
SELECT kind, event_time::DATE AS event_date, field_name, count(*) AS events,
       count(*) FILTER (value IS NULL) AS missing,
       count(*) FILTER (NOT CASE field_name
           WHEN 'amount' THEN TRY_CAST(value AS DOUBLE) BETWEEN 5 AND 500
           WHEN 'category' THEN value IN ('Electronics', 'Clothing', 'Groceries', 'Books', 'Beauty')
           WHEN 'payment_method' THEN value IN ('card', 'wallet', 'cod')
           WHEN 'event_type' THEN value IN ('login', 'search', 'add_to_cart', 'checkout', 'logout')
           WHEN 'device' THEN value IN ('mobile', 'desktop', 'tablet')
           ELSE value <> ''
       END) AS invalid
FROM cells
GROUP BY ALL
