SELECT coalesce(strftime(start_time, '%Y-%m'), 'undated') AS start_month, count(*) AS row_count,
       count(DISTINCT athlete_id) AS athletes, min(start_time) AS first_start, max(start_time) AS last_start,
       sum(activity_distance) AS total_distance
FROM {{activities}}
GROUP BY ALL
