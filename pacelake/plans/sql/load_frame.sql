SELECT * REPLACE (
    if(isnan(indoor), NULL, indoor) AS indoor,
    if(isnan(calories), NULL, calories) AS calories,
    if(isnan(power_watts), NULL, power_watts) AS power_watts,
    if(isnan(temperature), NULL, temperature::DOUBLE) AS temperature,
    weight_kg::VARCHAR::DOUBLE AS weight_kg,
    odometer_km::VARCHAR::DOUBLE AS odometer_km,
    uploaded_at::VARCHAR AS uploaded_at,
    recorded_on::VARCHAR AS recorded_on,
    to_json(lap_seconds)::VARCHAR AS lap_seconds,
    to_json(device)::VARCHAR AS device,
    hex(file_head) AS file_head
)
FROM device_uploads
WHERE greatest(length(to_json(lap_seconds)), length(to_json(device)), length(hex(file_head)), 0) <= 255
