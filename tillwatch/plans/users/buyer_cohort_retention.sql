WITH placed AS (
    SELECT *, min(week_start) OVER (PARTITION BY user_id) AS cohort_week
    FROM {dated_orders}
    WHERE user_id IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INTEGER AS week_number,
       count(DISTINCT user_id) AS buyers, cohort_size,
       count(DISTINCT user_id) / cohort_size AS retention, sum(revenue) AS revenue
FROM placed JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week_start, cohort_size
