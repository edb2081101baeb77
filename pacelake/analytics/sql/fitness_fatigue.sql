WITH days AS (
    SELECT athlete_id, start_date, sum(activity_duration_seconds) / 60 AS load_minutes
    FROM {{dated_activities}}
    WHERE activity_duration_seconds > 0
    GROUP BY ALL
)
SELECT athlete_id, this.start_date, this.load_minutes,
       sum(other.load_minutes / 42 * (41 / 42) ^ (this.start_date - other.start_date)) AS fitness,
       sum(other.load_minutes / 7 * (6 / 7) ^ (this.start_date - other.start_date)) AS fatigue
FROM days this JOIN days other USING (athlete_id)
WHERE other.start_date <= this.start_date
GROUP BY athlete_id, this.start_date, this.load_minutes
