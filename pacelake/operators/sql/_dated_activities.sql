SELECT * FROM {{activities}} WHERE start_time IS NOT NULL
