SELECT * EXCLUDE (delivery_id, fetched_at, is_complete), delivery_id, fetched_at
FROM {{flat_deliveries}}
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
