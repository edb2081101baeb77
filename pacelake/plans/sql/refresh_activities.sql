WITH loaded AS (SELECT * EXCLUDE (response_id, record_index) FROM {{valid_activities}})
SELECT * FROM loaded
UNION ALL
SELECT * FROM stored_activities WHERE NOT EXISTS (FROM loaded)
