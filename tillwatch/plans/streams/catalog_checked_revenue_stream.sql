SELECT event_time::DATE AS order_date, products.category AS catalog_category,
       CASE WHEN products.category IS NULL THEN 'unknown_product'
            WHEN order_events.category IS NULL THEN 'missing'
            WHEN order_events.category = products.category THEN 'match'
            ELSE 'mismatch' END AS status,
       count(*) AS order_count, sum(amount) AS total_revenue
FROM order_events LEFT JOIN products USING (product_id)
WHERE event_time IS NOT NULL
GROUP BY ALL
