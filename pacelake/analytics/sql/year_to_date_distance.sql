WITH days AS (
    SELECT athlete_id, start_date, sum(activity_distance) AS day_distance
    FROM {{dated_activities}}
    WHERE activity_distance > 0
    GROUP BY ALL
)
SELECT athlete_id, this.start_date, this.day_distance,
       sum(other.day_distance) FILTER (year(other.start_date) = year(this.start_date)) AS year_to_date,
       coalesce(sum(other.day_distance) FILTER (year(other.start_date) = year(this.start_date) - 1), 0)
           AS last_year_to_date
FROM days this JOIN days other USING (athlete_id)
WHERE strftime(other.start_date, '%m-%d') <= strftime(this.start_date, '%m-%d')
GROUP BY athlete_id, this.start_date, this.day_distance
