SELECT athlete_id, activity_type,
       floor(100 * activity_begin_latitude)::INTEGER AS begin_y,
       floor(100 * activity_begin_longitude)::INTEGER AS begin_x,
       floor(100 * activity_end_latitude)::INTEGER AS end_y,
       floor(100 * activity_end_longitude)::INTEGER AS end_x,
       floor(activity_distance / 500)::BIGINT AS length_band,
       count(DISTINCT activity_id) AS attempts,
       min(activity_duration_seconds) AS best_seconds, max(activity_duration_seconds) AS worst_seconds,
       first(activity_id ORDER BY activity_duration_seconds, activity_id) AS best_activity_id
FROM {{activities}}
WHERE has_begin AND has_end AND activity_distance > 0 AND activity_duration_seconds > 0
GROUP BY ALL
HAVING attempts >= 3
