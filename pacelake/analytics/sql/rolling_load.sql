WITH days AS (
    SELECT athlete_id, start_date, CAST(sum(activity_duration_seconds) AS BIGINT) AS day_seconds
    FROM {{dated_activities}}
    WHERE activity_duration_seconds > 0
    GROUP BY ALL
)
SELECT athlete_id, this.start_date, this.day_seconds,
       CAST(sum(other.day_seconds) FILTER (this.start_date - other.start_date < 7) AS BIGINT) AS seconds_7d,
       CAST(sum(other.day_seconds) AS BIGINT) AS seconds_28d,
       4 * seconds_7d / seconds_28d AS load_ratio
FROM days this JOIN days other USING (athlete_id)
WHERE this.start_date - other.start_date BETWEEN 0 AND 27
GROUP BY athlete_id, this.start_date, this.day_seconds
