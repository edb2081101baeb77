WITH sides AS (
    SELECT *, unnest(['stored', 'both']) AS load FROM stored_activities
    UNION ALL
    SELECT * EXCLUDE (delivery_id, fetched_at, is_complete), 'both' FROM {{flat_deliveries}} WHERE is_complete
),
cells AS (
    SELECT 'stored_activities' AS table_name, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sides)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (load))))
),
types AS (
    SELECT column_name, ordinal, max(sql_type_keeping_numbers) FILTER (load = 'stored') AS stored_type,
           max(sql_type_keeping_numbers) FILTER (load = 'both') AS joint_type
    FROM {{column_statistics}}
    GROUP BY column_name, ordinal
)
SELECT column_name, ordinal, stored_type,
       if(TRY_CAST(joint_type[9:-2] AS INT) < TRY_CAST(stored_type[9:-2] AS INT), stored_type, joint_type) AS needed_type,
       stored_type <> needed_type AS must_change
FROM types
