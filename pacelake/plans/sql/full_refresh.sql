WITH activities AS (SELECT * EXCLUDE (response_id, record_index) FROM {{valid_activities}}),
athletes AS (SELECT * EXCLUDE (response_id) FROM {{valid_athletes}}),
cells AS (
    SELECT 'stored_activities' AS table_name, 'activities' AS load, *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM activities)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stored_athletes', 'athletes', *
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM athletes)
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT load AS table_name, column_name, ordinal, missing_count + value_count AS row_count,
       value_count AS filled_count, sql_type_keeping_numbers AS sql_type
FROM {{column_statistics}}
