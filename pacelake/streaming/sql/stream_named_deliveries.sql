SELECT delivery_id, fetched_at, activity_id, athlete_id, activity_name, min(athlete_full_name) AS athlete_full_name
FROM {{flat_deliveries}} LEFT JOIN stored_athletes USING (athlete_id)
GROUP BY ALL
