WITH indoor AS (
    SELECT response_id, record_index, list(field_name) AS lacks
    FROM {{field_problems}}
    GROUP BY response_id, record_index
    HAVING bool_and(field_name IN ('elev_high', 'elev_low', 'start_latlng', 'end_latlng') AND problem <> 'wrong_type')
)
SELECT * EXCLUDE (response_id, record_index, lacks) REPLACE (
    if('start_latlng' IN lacks, NULL, activity_begin_latitude) AS activity_begin_latitude,
    if('start_latlng' IN lacks, NULL, activity_begin_longitude) AS activity_begin_longitude,
    if('end_latlng' IN lacks, NULL, activity_end_latitude) AS activity_end_latitude,
    if('end_latlng' IN lacks, NULL, activity_end_longitude) AS activity_end_longitude
)
FROM {{flat_records}} JOIN indoor USING (response_id, record_index)
