-- The stored activities with their start, if they have one, and whether their points are valid.
SELECT *,
       CASE WHEN regexp_full_match(activity_timestamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\dZ')
                 AND activity_timestamp >= '0001'
            THEN TRY_CAST(left(activity_timestamp, 19) AS TIMESTAMP)
       END AS start_time,
       CAST(start_time AS DATE) AS start_date,
       coalesce(abs(activity_begin_latitude) <= 90 AND abs(activity_begin_longitude) <= 180
                AND NOT (activity_begin_latitude = 0 AND activity_begin_longitude = 0), false) AS has_begin,
       coalesce(abs(activity_end_latitude) <= 90 AND abs(activity_end_longitude) <= 180
                AND NOT (activity_end_latitude = 0 AND activity_end_longitude = 0), false) AS has_end
FROM stored_activities
