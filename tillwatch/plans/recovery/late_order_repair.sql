SELECT recount.*, coalesce(streamed.order_count, 0) AS streamed_count,
       if(streamed.order_count IS NULL, 'inserted', 'updated') AS action
FROM {order_summary} AS recount
LEFT JOIN {order_summary_failed_write} AS streamed
    ON recount.window_start = streamed.window_start
    AND recount.category IS NOT DISTINCT FROM streamed.category
    AND recount.payment_method IS NOT DISTINCT FROM streamed.payment_method
WHERE recount.order_count IS DISTINCT FROM streamed.order_count
