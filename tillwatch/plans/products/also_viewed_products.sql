WITH seen AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM view_events
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
), alike AS (
    SELECT own.product_id, other.product_id AS other_product_id, count(*) AS shared_viewers,
           count(*) / (max(own.audience + other.audience) - count(*)) AS similarity
    FROM seen AS own JOIN seen AS other USING (user_id)
    WHERE own.product_id <> other.product_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT product_id,
       (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id))::INT
           AS neighbour_rank,
       other_product_id, shared_viewers, similarity
FROM alike
QUALIFY neighbour_rank <= 5
