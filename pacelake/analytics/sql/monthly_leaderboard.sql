WITH efforts AS (
    SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, activity_type, athlete_id, activity_id,
           CAST(floor(max(activity_distance)) AS BIGINT) AS metres
    FROM {{dated_activities}}
    WHERE activity_distance > 0
    GROUP BY ALL
)
SELECT start_month, activity_type,
       row_number() OVER (PARTITION BY start_month, activity_type ORDER BY sum(metres) DESC, athlete_id)::INTEGER
           AS place,
       athlete_id,
       (SELECT min(athlete_full_name) FROM stored_athletes s WHERE s.athlete_id = e.athlete_id) AS athlete_full_name,
       CAST(sum(metres) AS BIGINT) AS total_metres, count(*) AS activity_count
FROM efforts e
GROUP BY start_month, activity_type, athlete_id
QUALIFY place <= 10
