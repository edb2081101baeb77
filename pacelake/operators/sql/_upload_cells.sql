-- Every value of the device uploads as text, with the month of its row.
SELECT 'device_uploads' AS table_name, *
FROM (SELECT CAST(date_trunc('month', uploaded_at) AS DATE) AS month, CAST(COLUMNS(*) AS VARCHAR) FROM device_uploads)
UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (month))))
