WITH loaded AS (SELECT * EXCLUDE (response_id) FROM {{valid_athletes}})
SELECT * FROM loaded
UNION ALL
SELECT * FROM stored_athletes WHERE NOT EXISTS (FROM loaded)
