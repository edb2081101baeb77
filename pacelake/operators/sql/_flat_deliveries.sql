-- The activity feed in flat form.
SELECT delivery_id, fetched_at,
       id AS activity_id, name AS activity_name, athlete.id AS athlete_id, type AS activity_type,
       start_date_local AS activity_timestamp, distance AS activity_distance,
       elapsed_time AS activity_duration_seconds,
       elev_high AS activity_elevation_high, elev_low AS activity_elevation_low,
       average_speed AS activity_avg_speed, max_speed AS activity_max_speed,
       start_latlng[1] AS activity_begin_latitude, start_latlng[2] AS activity_begin_longitude,
       end_latlng[1] AS activity_end_latitude, end_latlng[2] AS activity_end_longitude,
       coalesce(athlete IS NOT NULL AND len(start_latlng) >= 2 AND len(end_latlng) >= 2, false) AS is_complete
FROM activity_feed
