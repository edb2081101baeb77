-- All activity records, valid or not, in flat form, after their response and position.
SELECT response_id, record_index,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS activity_id,
       record ->> '$.name' AS activity_name,
       TRY_CAST(record ->> '$.athlete.id' AS BIGINT) AS athlete_id,
       record ->> '$.type' AS activity_type,
       record ->> '$.start_date_local' AS activity_timestamp,
       TRY_CAST(record ->> '$.distance' AS DOUBLE) AS activity_distance,
       TRY_CAST(record ->> '$.elapsed_time' AS BIGINT) AS activity_duration_seconds,
       TRY_CAST(record ->> '$.elev_high' AS DOUBLE) AS activity_elevation_high,
       TRY_CAST(record ->> '$.elev_low' AS DOUBLE) AS activity_elevation_low,
       TRY_CAST(record ->> '$.average_speed' AS DOUBLE) AS activity_avg_speed,
       TRY_CAST(record ->> '$.max_speed' AS DOUBLE) AS activity_max_speed,
       TRY_CAST(record ->> '$.start_latlng[0]' AS DOUBLE) AS activity_begin_latitude,
       TRY_CAST(record ->> '$.start_latlng[1]' AS DOUBLE) AS activity_begin_longitude,
       TRY_CAST(record ->> '$.end_latlng[0]' AS DOUBLE) AS activity_end_latitude,
       TRY_CAST(record ->> '$.end_latlng[1]' AS DOUBLE) AS activity_end_longitude
FROM {{records}}
WHERE endpoint = 'activities'
