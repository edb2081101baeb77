WITH months AS (SELECT athlete_id, CAST(date_trunc('month', start_date) AS DATE) AS month FROM {{dated_activities}}),
cohorts AS (
    SELECT athlete_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM months
    GROUP BY athlete_id
)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT athlete_id) AS active_athletes, cohort_size, active_athletes / cohort_size AS retention
FROM months JOIN cohorts USING (athlete_id)
GROUP BY cohort_month, months_since, cohort_size
