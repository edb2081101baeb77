SELECT athlete_id, activity_type, count(*) AS activity_count, avg(activity_avg_speed) AS mean_speed,
       365 * regr_slope(activity_avg_speed, start_date - DATE '1970-01-01') AS speed_per_year
FROM {{dated_activities}}
WHERE activity_avg_speed > 0
GROUP BY athlete_id, activity_type
HAVING count(DISTINCT start_date) >= 10 AND count(DISTINCT activity_avg_speed) >= 2
