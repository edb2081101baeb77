WITH versions AS (
    SELECT activity_id, athlete_id AS owner, activity_duration_seconds AS duration FROM stored_activities
    UNION ALL
    SELECT id, athlete.id, elapsed_time FROM activity_feed
),
claims AS (
    SELECT upload_id, athlete_id, activity_id,
           CASE WHEN list_count(lap_seconds) = len(lap_seconds) THEN list_sum(lap_seconds)::BIGINT END AS lap_total
    FROM device_uploads
)
SELECT upload_id, athlete_id, claims.activity_id, lap_total,
       CASE WHEN claims.activity_id IS NULL THEN 'unlinked'
            WHEN count(versions.activity_id) = 0 THEN 'missing_activity'
            WHEN athlete_id IS NOT NULL AND bool_and(owner IS DISTINCT FROM athlete_id) THEN 'other_owner'
            WHEN lap_total NOT BETWEEN min(duration) * 0.75 AND max(duration) * 1.25 THEN 'laps_disagree'
       END AS finding
FROM claims LEFT JOIN versions USING (activity_id)
GROUP BY upload_id, athlete_id, claims.activity_id, lap_total
HAVING finding IS NOT NULL
