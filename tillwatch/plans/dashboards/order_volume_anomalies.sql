WITH series AS (
    SELECT hour_start, count(event_time) AS order_count
    FROM {order_hours}
    LEFT JOIN order_events ON date_trunc('hour', event_time) = hour_start
    GROUP BY ALL
), judged AS (
    SELECT *,
           if(count(*) OVER history >= 7, median(order_count::DOUBLE) OVER history, NULL)
               AS usual_count,
           if(count(*) OVER history >= 7, mad(order_count::DOUBLE) OVER history, NULL) AS deviation
    FROM series
    WINDOW history AS (
        PARTITION BY hour(hour_start) ORDER BY hour_start
        RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT *, abs(order_count - usual_count) > 4 * greatest(deviation, 1) AS is_anomaly FROM judged
