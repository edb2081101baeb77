WITH weeks AS (
    SELECT athlete_id, activity_type, CAST(date_trunc('week', start_date) AS DATE) AS week_start,
           count(*) AS activity_count, CAST(count(DISTINCT start_date) AS INTEGER) AS active_days,
           sum(greatest(activity_distance, 0)) AS total_distance,
           CAST(sum(greatest(activity_duration_seconds, 0)) AS BIGINT) AS total_seconds
    FROM {{dated_activities}}
    GROUP BY ALL
)
SELECT this.*, coalesce(earlier.total_distance, 0) AS previous_week_distance
FROM weeks this
LEFT JOIN weeks earlier
       ON earlier.athlete_id = this.athlete_id AND earlier.activity_type IS NOT DISTINCT FROM this.activity_type
      AND earlier.week_start = this.week_start - 7
