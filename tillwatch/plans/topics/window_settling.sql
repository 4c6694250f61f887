WITH waited AS (
    SELECT topic, broker_time, unnest([0, 1, 2, 5, 10, 30, 60]) AS wait_minutes,
           time_bucket(INTERVAL 5 MINUTE, event_time) + INTERVAL 5 MINUTE AS window_end
    FROM {parsed_messages}
    WHERE event_time IS NOT NULL
), per_window AS (
    SELECT topic, wait_minutes, count(*) AS messages,
           count(*) FILTER (broker_time <= window_end + to_minutes(wait_minutes)) AS arrived
    FROM waited
    GROUP BY topic, wait_minutes, window_end
)
SELECT topic, wait_minutes, count(*) AS windows,
       count(*) FILTER (arrived = messages) AS complete_windows,
       sum(messages)::BIGINT AS timed_messages, sum(arrived) / sum(messages) AS arrived_share
FROM per_window
GROUP BY ALL
