WITH latest AS (
    SELECT * EXCLUDE (delivery_id, fetched_at, is_complete)
    FROM {{flat_deliveries}}
    WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY activity_id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT * FROM stored_activities ANTI JOIN latest USING (activity_id)
UNION ALL
SELECT * FROM latest
