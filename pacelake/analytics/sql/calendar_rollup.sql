SELECT CASE grouping(start_year, start_month, activity_type)
            WHEN 0 THEN 'month_type' WHEN 1 THEN 'month' WHEN 2 THEN 'year_type'
            WHEN 3 THEN 'year' WHEN 6 THEN 'type' ELSE 'all'
       END AS grain,
       start_year, start_month, activity_type, count(*) AS activity_count, count(DISTINCT athlete_id) AS athletes,
       sum(greatest(activity_distance, 0)) AS total_distance,
       CAST(sum(greatest(activity_duration_seconds, 0)) AS BIGINT) AS total_seconds
FROM (
    SELECT *, year(start_date)::INTEGER AS start_year, month(start_date)::INTEGER AS start_month
    FROM {{dated_activities}}
)
GROUP BY ROLLUP (start_year, start_month), ROLLUP (activity_type)
HAVING count(*) > 0
