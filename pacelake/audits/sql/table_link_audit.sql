WITH activity_ids AS (
    SELECT activity_id AS id, count(*) AS row_count, count(DISTINCT a) AS version_count
    FROM stored_activities a GROUP BY id
),
owners AS (SELECT athlete_id AS id, count(*), count(DISTINCT a) FROM stored_activities a GROUP BY id),
athlete_ids AS (
    SELECT athlete_id AS id, count(*) AS row_count, count(DISTINCT athlete_full_name) AS version_count
    FROM stored_athletes GROUP BY id
)
SELECT if(version_count = 1, 'repeated_activity', 'conflicting_activity') AS finding, *
FROM activity_ids WHERE row_count > 1
UNION ALL SELECT if(version_count = 1, 'repeated_athlete', 'conflicting_athlete'), *
          FROM athlete_ids WHERE row_count > 1
UNION ALL SELECT 'missing_athlete', * FROM owners ANTI JOIN athlete_ids USING (id)
UNION ALL SELECT 'idle_athlete', * FROM athlete_ids ANTI JOIN owners USING (id)
