WITH tested AS (
    SELECT activity_id, athlete_id,
           start_time IS NULL AS undated,
           NOT has_begin AND coalesce(activity_begin_latitude, activity_begin_longitude) IS NOT NULL AS bad_begin_point,
           NOT has_end AND coalesce(activity_end_latitude, activity_end_longitude) IS NOT NULL AS bad_end_point,
           coalesce(activity_type, '') = '' AS no_type,
           coalesce(activity_distance < 0, true) AS bad_distance,
           coalesce(activity_duration_seconds <= 0, true) AS bad_duration,
           activity_elevation_high < activity_elevation_low AS elevation_inverted,
           activity_max_speed < activity_avg_speed AS speed_inverted
    FROM {{activities}}
)
SELECT rule_name, count(*) FILTER (fails) AS failing_rows,
       count(DISTINCT athlete_id) FILTER (fails) AS failing_athletes,
       min(activity_id) FILTER (fails) AS first_activity_id
FROM tested UNPIVOT INCLUDE NULLS (fails FOR rule_name IN (COLUMNS(* EXCLUDE (activity_id, athlete_id))))
GROUP BY rule_name
