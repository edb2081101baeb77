SELECT athlete_id, athlete_full_name, activity_type, count(*) AS activity_count,
       sum(activity_distance) AS total_distance, CAST(sum(activity_duration_seconds) AS BIGINT) AS total_seconds
FROM stored_activities JOIN (SELECT DISTINCT * FROM stored_athletes) USING (athlete_id)
GROUP BY ALL
