WITH answers AS (
    SELECT response_id FROM {{latest_responses}} JOIN accounts USING (account_id) WHERE access_token <> ''
),
loaded AS (
    SELECT *, 1 AS is_activity FROM {{valid_activities}}
    UNION ALL BY NAME
    SELECT *, 1 AS is_profile FROM {{valid_athletes}}
)
SELECT athlete_id, count(is_profile) AS profile_rows, count(is_activity) AS activity_rows,
       sum(activity_distance) AS total_distance, CAST(sum(activity_duration_seconds) AS BIGINT) AS total_seconds
FROM loaded JOIN answers USING (response_id)
GROUP BY athlete_id
