WITH ordered AS (
    SELECT *, lag(event_type) OVER visit AS before, lead(event_type) OVER visit AS after,
           epoch_us(lead(event_time) OVER visit) - epoch_us(event_time) AS gap
    FROM (SELECT DISTINCT session_id, event_time, event_type, step FROM {session_events})
    WHERE step IS NOT NULL
    WINDOW visit AS (PARTITION BY session_id ORDER BY event_time, step)
), moves AS (
    SELECT event_type AS from_step, coalesce(after, 'end') AS to_step, gap FROM ordered
    UNION ALL
    SELECT 'start', event_type, NULL FROM ordered WHERE before IS NULL
)
SELECT from_step, to_step, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_step) AS share,
       avg(gap) / 1e6 AS avg_gap_seconds
FROM moves
GROUP BY from_step, to_step
