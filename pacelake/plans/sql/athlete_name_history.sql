WITH sightings AS (
    SELECT id AS athlete_id, fetched_at, arg_max(firstname || ' ' || lastname, delivery_id) AS athlete_full_name
    FROM athlete_feed
    WHERE firstname IS NOT NULL AND lastname IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT * FROM sightings
    QUALIFY athlete_full_name IS DISTINCT FROM lag(athlete_full_name) OVER (PARTITION BY athlete_id ORDER BY fetched_at)
)
SELECT athlete_id, CAST(row_number() OVER history AS INTEGER) AS version_number, athlete_full_name,
       fetched_at AS valid_from, lead(fetched_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY athlete_id ORDER BY fetched_at)
