WITH centred AS (
    SELECT activity_id, athlete_id, activity_type, activity_avg_speed,
           quantile_disc(activity_avg_speed, 0.5) OVER (PARTITION BY activity_type) AS median_speed
    FROM stored_activities
    WHERE activity_avg_speed > 0
)
SELECT *, quantile_disc(abs(activity_avg_speed - median_speed), 0.5) OVER (PARTITION BY activity_type) AS spread,
       (activity_avg_speed - median_speed) / nullif(spread, 0) AS score
FROM centred
QUALIFY spread > 0 AND abs(activity_avg_speed - median_speed) > 6 * spread
