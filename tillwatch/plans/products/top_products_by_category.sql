WITH weekly AS (
    SELECT week_start, products.category, product_id,
           sum(revenue::DECIMAL(38, 2))::DOUBLE AS revenue, count(*) AS order_count
    FROM {dated_orders} JOIN products USING (product_id)
    GROUP BY ALL
)
SELECT week_start, category,
       row_number() OVER (
           PARTITION BY week_start, category ORDER BY revenue DESC, product_id
       )::INT AS product_rank,
       product_id, revenue, order_count
FROM weekly
QUALIFY product_rank <= 10
