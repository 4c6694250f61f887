WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, product_id,
           count(*) AS view_count
    FROM {views_decoded}
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY view_count DESC, product_id))::INT
           AS product_rank,
       product_id, view_count,
       coalesce(max(view_count) OVER (
           PARTITION BY product_id ORDER BY window_start
           RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING
       ), 0) AS previous_count
FROM counts
QUALIFY product_rank <= 5
