WITH cells AS (SELECT *, month AS load FROM {{upload_cells}} WHERE month IS NOT NULL)
SELECT load AS load_month, column_name, sql_type,
       lag(sql_type) OVER (PARTITION BY column_name ORDER BY load) AS previous_type,
       coalesce(previous_type <> sql_type, false) AS changed
FROM {{column_statistics}}
