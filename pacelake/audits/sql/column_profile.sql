WITH cells AS (SELECT *, 1 AS load FROM {{upload_cells}})
SELECT column_name, ordinal, missing_count, value_count,
       CASE WHEN value_count > 0 THEN sql_type = 'BOOLEAN' END AS is_boolean,
       CASE WHEN value_count > 0 THEN sql_type = 'FLOAT' END AS is_fractional,
       min_integer, max_integer, max_digits, max_length
FROM {{column_statistics}}
