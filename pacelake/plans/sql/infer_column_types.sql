WITH cells AS (SELECT *, 1 AS load FROM {{upload_cells}})
SELECT column_name, ordinal, sql_type, sql_type_keeping_numbers FROM {{column_statistics}}
