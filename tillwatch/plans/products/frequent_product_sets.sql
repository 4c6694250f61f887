WITH RECURSIVE entries AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, order_date) AS basket, product_id
    FROM {dated_orders}
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), size AS (
    SELECT max(basket) FROM entries
), common AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
    FROM entries
    QUALIFY baskets >= 3 AND baskets * 1000 >= (FROM size)
), found AS (
    SELECT basket, [product_id] AS items, baskets / (FROM size) AS chance FROM common
    UNION ALL
    SELECT basket, list_append(items, product_id), chance * baskets / (FROM size)
    FROM found JOIN common USING (basket)
    WHERE product_id > items[-1] AND len(items) < 4
)
SELECT array_to_string(items, ',') AS product_ids, len(items)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (FROM size) AS support,
       count(*) / (FROM size) / max(chance) AS lift
FROM found
WHERE len(items) > 1
GROUP BY items
HAVING count(*) >= 3 AND count(*) * 1000 >= (FROM size)
