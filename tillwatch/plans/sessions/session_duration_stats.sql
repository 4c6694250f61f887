WITH lengths AS (
    SELECT started::DATE AS start_date, device, count(*) AS sessions,
           list_sort(list(date_diff('second', started, ended))) AS rising,
           count(*) FILTER (events = 1) / count(*) AS bounce_share
    FROM {whole_sessions}
    GROUP BY ALL
)
SELECT start_date, device, sessions, rising[(sessions + 1) // 2] AS median_seconds,
       rising[(9 * sessions + 9) // 10] AS p90_seconds, rising[sessions] AS max_seconds,
       bounce_share
FROM lengths
