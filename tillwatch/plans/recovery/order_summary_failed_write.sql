SELECT * EXCLUDE (batch_id), batch_id AS last_batch_id, count(*) OVER log AS revisions
FROM {order_revision_log}
WINDOW log AS (PARTITION BY window_start, category, payment_method)
QUALIFY batch_id = max(batch_id) OVER log
