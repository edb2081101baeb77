WITH marks AS (
    SELECT *
    FROM (
        SELECT athlete_id, activity_type, activity_id AS id, activity_distance AS distance,
               CAST(activity_duration_seconds AS DOUBLE) AS duration_seconds, activity_avg_speed AS avg_speed,
               activity_max_speed AS max_speed, activity_elevation_high AS elevation_high
        FROM stored_activities
    ) UNPIVOT (best_value FOR metric IN (distance, duration_seconds, avg_speed, max_speed, elevation_high))
    QUALIFY rank() OVER (PARTITION BY athlete_id, activity_type, metric ORDER BY best_value DESC) = 1
)
SELECT athlete_id, activity_type, metric, best_value, min(id) AS activity_id, count(DISTINCT id) AS tied_activities
FROM marks
GROUP BY ALL
