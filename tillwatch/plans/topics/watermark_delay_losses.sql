WITH numbered AS (
    SELECT topic, event_time,
           dense_rank() OVER (PARTITION BY topic ORDER BY date_trunc('minute', broker_time)) AS n
    FROM {parsed_messages}
), minutes AS (
    SELECT topic, n, max(max(event_time)) OVER (
        PARTITION BY topic ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
    ) AS clock
    FROM numbered
    GROUP BY topic, n
), clocked AS (
    SELECT topic, clock,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
    FROM numbered JOIN minutes USING (topic, n)
), counted AS (
    SELECT topic, delay_minutes, count(window_end) AS timed_messages,
           count(*) FILTER (window_end <= clock - to_minutes(delay_minutes)) AS lost_messages
    FROM (
        SELECT topic, unnest([0, 2, 10, 30, 60]) AS delay_minutes
        FROM (SELECT unnest(['order', 'activity']) AS topic)
    )
    LEFT JOIN clocked USING (topic)
    GROUP BY ALL
)
SELECT *, lost_messages / nullif(timed_messages, 0) AS lost_share FROM counted
