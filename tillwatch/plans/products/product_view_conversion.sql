WITH seen AS (
    SELECT product_id, user_id, EXISTS (
        FROM order_events AS placed
        WHERE placed.user_id = viewed.user_id AND placed.product_id = viewed.product_id
          AND placed.event_time BETWEEN viewed.event_time AND viewed.event_time + INTERVAL 24 HOUR
    ) AS converted
    FROM view_events AS viewed
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT product_id, category, count(user_id) AS views, count(DISTINCT user_id) AS viewers,
       count(*) FILTER (converted) AS converted_views,
       count(*) FILTER (converted) / nullif(count(user_id), 0) AS conversion
FROM products LEFT JOIN seen USING (product_id)
GROUP BY ALL
