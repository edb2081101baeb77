SELECT activity_id, athlete_id,
       CASE WHEN has_begin AND has_end THEN 2 * 6371000 * asin(least(1, sqrt(
           sin(radians(activity_end_latitude - activity_begin_latitude) / 2) ^ 2
           + cos(radians(activity_begin_latitude)) * cos(radians(activity_end_latitude))
             * sin(radians(activity_end_longitude - activity_begin_longitude) / 2) ^ 2)))
       END AS gap_metres,
       CASE WHEN gap_metres <= 200 THEN 'loop' WHEN gap_metres > 200 THEN 'one_way' ELSE 'unknown' END AS shape,
       CASE WHEN activity_distance > 0 THEN gap_metres / activity_distance END AS straightness
FROM {{activities}}
