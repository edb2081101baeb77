WITH longest AS (
    SELECT athlete_id, activity_type, start_time, activity_id, activity_distance AS record_distance
    FROM {{dated_activities}}
    WHERE activity_distance > 0
    QUALIFY row_number() OVER (
        PARTITION BY athlete_id, activity_type, start_time ORDER BY activity_distance DESC, activity_id) = 1
)
SELECT *,
       max(record_distance) OVER (
           PARTITION BY athlete_id, activity_type ORDER BY start_time
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record
FROM longest
QUALIFY previous_record IS NULL OR record_distance > previous_record
