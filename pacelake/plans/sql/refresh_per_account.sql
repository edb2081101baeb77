WITH accepted AS (
    SELECT * EXCLUDE (response_id, record_index)
    FROM {{valid_activities}}
    SEMI JOIN {{latest_responses}} USING (response_id)
    ANTI JOIN {{field_problems}} USING (response_id)
)
SELECT * FROM stored_activities ANTI JOIN accepted USING (athlete_id)
UNION ALL
SELECT * FROM accepted
