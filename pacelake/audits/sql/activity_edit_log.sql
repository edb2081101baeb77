WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, delivery_id) AS version
    FROM (SELECT DISTINCT * FROM activity_feed)
),
compared AS (
    SELECT b.delivery_id, b.id AS activity_id, a.delivery_id AS previous_delivery_id, b.fetched_at AS changed_at,
           a.name IS DISTINCT FROM b.name AS name,
           a.athlete IS DISTINCT FROM b.athlete AS athlete,
           a.type IS DISTINCT FROM b.type AS type,
           a.start_date_local IS DISTINCT FROM b.start_date_local AS start_date_local,
           a.distance IS DISTINCT FROM b.distance AS distance,
           a.elapsed_time IS DISTINCT FROM b.elapsed_time AS elapsed_time,
           a.elev_high IS DISTINCT FROM b.elev_high AS elev_high,
           a.elev_low IS DISTINCT FROM b.elev_low AS elev_low,
           a.average_speed IS DISTINCT FROM b.average_speed AS average_speed,
           a.max_speed IS DISTINCT FROM b.max_speed AS max_speed,
           a.start_latlng IS DISTINCT FROM b.start_latlng AS start_latlng,
           a.end_latlng IS DISTINCT FROM b.end_latlng AS end_latlng
    FROM versions a JOIN versions b ON a.id = b.id AND a.version + 1 = b.version
)
SELECT delivery_id, field_name, activity_id, previous_delivery_id, changed_at
FROM compared
UNPIVOT (differs FOR field_name IN (COLUMNS(* EXCLUDE (delivery_id, activity_id, previous_delivery_id, changed_at))))
WHERE differs
