WITH buyers AS (
    SELECT user_id, max(event_time) AS last_order, count(*) AS order_count,
           sum(revenue::DECIMAL(38, 2))::DOUBLE AS spend
    FROM {dated_orders}
    WHERE user_id IS NOT NULL
    GROUP BY ALL
), size AS (
    SELECT count(*) FROM buyers
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // (FROM size))::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // (FROM size))::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // (FROM size))::INT AS spend_score
FROM buyers
