-- Each message's half-hour batch, and the greatest event time up to two batches before it.
WITH numbered AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY topic ORDER BY time_bucket(INTERVAL 30 MINUTE, broker_time)
    ) - 1 AS batch_id
    FROM {parsed_messages}
), batches AS (
    SELECT topic, batch_id, max(max(event_time)) OVER (
        PARTITION BY topic ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) AS clock
    FROM numbered
    GROUP BY topic, batch_id
)
SELECT topic, partition_id, msg_offset, batch_id, clock,
       time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
FROM numbered JOIN batches USING (topic, batch_id)
