-- The archived orders that have a time, with 0 as the revenue of a null or non-finite amount.
SELECT *, event_time::DATE AS order_date, date_trunc('week', event_time)::DATE AS week_start,
       if(isfinite(amount), amount, 0) AS revenue
FROM order_events
WHERE event_time IS NOT NULL
