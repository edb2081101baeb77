WITH responses AS MATERIALIZED (
    SELECT answer_id AS response_id, account_id, page, 'activities' AS endpoint, status, body, NULL AS fetched_at
    FROM {{walked_pages}} JOIN {{renewed_accounts}} USING (account_id)
    WHERE may_fetch AND closing = 'complete' AND outcome = 'filled'
),
kept AS (
    SELECT valid.* EXCLUDE (response_id, record_index)
    FROM {{valid_activities}} valid JOIN responses USING (response_id)
    WHERE activity_id IS NOT NULL AND athlete_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY account_id DESC, page DESC, record_index DESC) = 1
)
SELECT * FROM stored_activities ANTI JOIN kept USING (athlete_id)
UNION ALL
SELECT * FROM kept
