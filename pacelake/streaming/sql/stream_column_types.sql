WITH cells AS (SELECT *, 1 AS load FROM {{upload_cells}})
SELECT column_name, value_count, sql_type FROM {{column_statistics}}
