WITH revoked AS (
    SELECT athlete_id AS revoked_id FROM accounts GROUP BY athlete_id HAVING bool_and(coalesce(access_token, '') = '')
),
owners AS (
    SELECT 'stored_activities' AS table_name, athlete_id FROM stored_activities
    UNION ALL SELECT 'stored_athletes', athlete_id FROM stored_athletes
    UNION ALL SELECT 'device_uploads', athlete_id FROM device_uploads
)
SELECT names.table_name, count(owners.table_name) AS rows_before, count(revoked_id) AS rows_deleted,
       count(DISTINCT revoked_id) AS athletes_deleted, rows_before - rows_deleted AS rows_after
FROM (VALUES ('stored_activities'), ('stored_athletes'), ('device_uploads')) names (table_name)
LEFT JOIN owners USING (table_name)
LEFT JOIN revoked ON athlete_id = revoked_id
GROUP BY names.table_name
