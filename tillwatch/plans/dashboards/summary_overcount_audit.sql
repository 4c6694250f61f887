WITH logs AS (
    SELECT 'order' AS summary, window_start, window_end, [category, payment_method] AS keys,
           order_count AS counted, total_revenue, NULL AS span
    FROM order_summary_log
    UNION ALL
    SELECT 'activity', window_start, window_end, [user_id, device, location], event_count, NULL,
           [epoch_us(session_start), epoch_us(session_end), session_duration_seconds]
    FROM activity_summary_log
), counts AS (
    SELECT summary, window_start, window_end, keys, counted, count(*) AS copies,
           count(DISTINCT (total_revenue, span)) AS variants
    FROM logs
    GROUP BY ALL
), groups AS (
    SELECT summary, window_start, window_end, keys, sum(copies) AS log_rows,
           sum(variants) AS distinct_rows, sum(counted * copies) AS naive, max(counted) AS newest,
           max(variants) > 1 AS conflicts
    FROM counts
    GROUP BY ALL
)
SELECT summary, window_start::DATE AS window_date, sum(log_rows)::BIGINT AS log_rows,
       sum(log_rows - distinct_rows)::BIGINT AS replayed_rows, count(*) AS group_count,
       sum(naive)::BIGINT AS naive_total, sum(newest)::BIGINT AS true_total,
       count(*) FILTER (conflicts) AS conflicting_groups
FROM groups
GROUP BY ALL
