WITH orders AS (
    SELECT user_id, delivery_date,
           date_trunc('month', min(delivery_date) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM merged_table
    WHERE user_id IS NOT NULL AND delivery_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, delivery_date)::INTEGER AS months_since,
       count(DISTINCT user_id) AS active_users, cohort_size,
       active_users / cohort_size AS retention
FROM orders JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
