-- The valid profile records in flat form, after their response.
SELECT response_id,
       TRY_CAST(record ->> '$.id' AS BIGINT) AS athlete_id,
       (record ->> '$.firstname') || ' ' || (record ->> '$.lastname') AS athlete_full_name
FROM {{records}} ANTI JOIN {{field_problems}} USING (response_id, record_index)
WHERE endpoint = 'athlete'
