WITH latest AS (
    SELECT id AS athlete_id, firstname || ' ' || lastname AS athlete_full_name
    FROM athlete_feed
    WHERE firstname IS NOT NULL AND lastname IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT athlete_id, latest.athlete_full_name,
       CASE bool_and(old.athlete_full_name = latest.athlete_full_name)
            WHEN true THEN 'confirmed' WHEN false THEN 'updated' ELSE 'inserted'
       END AS outcome
FROM latest LEFT JOIN stored_athletes old USING (athlete_id)
GROUP BY athlete_id, latest.athlete_full_name
UNION ALL
SELECT *, 'untouched' FROM stored_athletes ANTI JOIN latest USING (athlete_id)
