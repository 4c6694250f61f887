WITH logs AS (
    SELECT 'realtime_order_summary' AS table_name, count(*) AS log_rows,
           'window_start,window_end,category,payment_method,total_revenue,order_count' AS names
    FROM order_summary_log
    UNION ALL
    SELECT 'user_activity_summary', count(*),
           'window_start,window_end,user_id,device,location,event_count,'
           || 'session_start,session_end,session_duration_seconds'
    FROM activity_summary_log
)
SELECT table_name, unnest(['created', 'loaded', 'set_up_again', 'reset']) AS stage,
       unnest([0, log_rows, log_rows, 0]) AS row_count, names AS column_names
FROM logs
