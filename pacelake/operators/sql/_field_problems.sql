-- One row per record and failing key.
WITH leaves (endpoint, field_name, path, container, takes) AS (
    VALUES ('activities', 'id', '$.id', NULL, 'bigint'),
           ('activities', 'name', '$.name', NULL, 'string'),
           ('activities', 'athlete', '$.athlete.id', 'OBJECT', 'bigint'),
           ('activities', 'type', '$.type', NULL, 'string'),
           ('activities', 'start_date_local', '$.start_date_local', NULL, 'string'),
           ('activities', 'distance', '$.distance', NULL, 'double'),
           ('activities', 'elapsed_time', '$.elapsed_time', NULL, 'bigint'),
           ('activities', 'elev_high', '$.elev_high', NULL, 'double'),
           ('activities', 'elev_low', '$.elev_low', NULL, 'double'),
           ('activities', 'average_speed', '$.average_speed', NULL, 'double'),
           ('activities', 'max_speed', '$.max_speed', NULL, 'double'),
           ('activities', 'start_latlng', '$.start_latlng[0]', 'ARRAY', 'double'),
           ('activities', 'start_latlng', '$.start_latlng[1]', 'ARRAY', 'double'),
           ('activities', 'end_latlng', '$.end_latlng[0]', 'ARRAY', 'double'),
           ('activities', 'end_latlng', '$.end_latlng[1]', 'ARRAY', 'double'),
           ('athlete', 'id', '$.id', NULL, 'bigint'),
           ('athlete', 'firstname', '$.firstname', NULL, 'name'),
           ('athlete', 'lastname', '$.lastname', NULL, 'name')
),
all_records AS {{records}},
typed AS (
    SELECT *, json_type(record, '$.' || field_name) AS key_type, json_type(record, path) AS leaf_type
    FROM all_records JOIN leaves USING (endpoint)
    WHERE json_type(record) = 'OBJECT'
),
judged AS (
    SELECT *,
           CASE WHEN key_type IS NULL THEN 'missing'
                WHEN key_type = 'NULL' AND (container IS NOT NULL OR takes = 'name') THEN 'null'
                WHEN key_type <> container THEN 'wrong_type'
                WHEN leaf_type IS NULL THEN if(container = 'ARRAY', 'short', 'missing')
                WHEN leaf_type = 'NULL' THEN NULL
                WHEN takes IN ('string', 'name') AND leaf_type = 'VARCHAR' THEN NULL
                WHEN takes = 'double' AND leaf_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN NULL
                WHEN takes = 'bigint' AND leaf_type IN ('BIGINT', 'UBIGINT')
                     AND TRY_CAST(json_extract_string(record, path) AS BIGINT) IS NOT NULL THEN NULL
                ELSE 'wrong_type'
           END AS problem
    FROM typed
)
SELECT response_id, account_id, endpoint, record_index, field_name, min(problem) AS problem
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT response_id, account_id, endpoint, record_index, 'record', 'wrong_type'
FROM all_records
WHERE json_type(record) IS DISTINCT FROM 'OBJECT'
