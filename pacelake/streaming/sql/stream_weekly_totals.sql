-- The latest versions take the place of the stored activities.
WITH stored_activities AS (
    SELECT * FROM {{flat_deliveries}}
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT athlete_id, activity_type, CAST(date_trunc('week', start_date) AS DATE) AS week_start,
       count(*) AS activity_count, CAST(sum(floor(greatest(activity_distance, 0))) AS BIGINT) AS total_metres,
       CAST(sum(greatest(activity_duration_seconds, 0)) AS BIGINT) AS total_seconds
FROM {{dated_activities}}
WHERE athlete_id IS NOT NULL
GROUP BY ALL
