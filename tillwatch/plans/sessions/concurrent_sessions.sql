WITH visits AS {whole_sessions}, starts AS (
    SELECT own.session_id, own.started, count(*) AS open_sessions
    FROM visits AS own
    JOIN visits AS other ON own.started BETWEEN other.started AND other.ended
    GROUP BY ALL
)
SELECT date_trunc('hour', started) AS hour_start, count(*) AS sessions_started,
       max(open_sessions) AS peak_open,
       first(started ORDER BY open_sessions DESC, started) AS peak_time
FROM starts
GROUP BY ALL
