WITH logins AS {{renewed_accounts}},
answers AS (SELECT response_id FROM {{latest_responses}} JOIN logins USING (account_id) WHERE may_fetch),
new_activities AS (FROM {{valid_activities}} SEMI JOIN answers USING (response_id)),
new_athletes AS (FROM {{valid_athletes}} SEMI JOIN answers USING (response_id)),
loaded AS (
    SELECT *, 1 AS is_activity
    FROM (FROM stored_activities ANTI JOIN new_activities USING (athlete_id) UNION ALL BY NAME FROM new_activities)
    UNION ALL BY NAME
    SELECT *, 1 AS is_profile
    FROM (FROM stored_athletes ANTI JOIN new_athletes USING (athlete_id) UNION ALL BY NAME FROM new_athletes)
)
SELECT athlete_id, count(is_profile) AS profile_rows, count(is_activity) AS activity_rows,
       sum(activity_duration_seconds)::BIGINT AS total_seconds,
       (SELECT count(*) FROM logins WHERE renewal = 'renewed' AND logins.athlete_id = loaded.athlete_id) AS renewed_accounts
FROM loaded
GROUP BY athlete_id
