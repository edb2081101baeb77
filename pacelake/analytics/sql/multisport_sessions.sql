WITH legs AS (
    SELECT *, start_time + to_seconds(activity_duration_seconds) AS end_time
    FROM {{dated_activities}}
    WHERE activity_duration_seconds > 0
),
reached AS (
    SELECT *, max(end_time) OVER (
        PARTITION BY athlete_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
    FROM legs
),
numbered AS (
    SELECT *, count(*) FILTER (start_time > reach + INTERVAL 1800 SECOND)
        OVER (PARTITION BY athlete_id ORDER BY start_time) AS session_number
    FROM reached
)
SELECT athlete_id, min(start_time) AS session_start, max(end_time) AS session_end,
       count(DISTINCT activity_id) AS activity_count, count(DISTINCT activity_type)::INTEGER AS type_count
FROM numbered
GROUP BY athlete_id, session_number
HAVING type_count >= 2
