SELECT *, count(*) OVER log AS revisions
FROM order_summary_log
WINDOW log AS (PARTITION BY window_start, window_end, category, payment_method)
QUALIFY row_number() OVER (log ORDER BY order_count DESC, total_revenue DESC NULLS LAST) = 1
