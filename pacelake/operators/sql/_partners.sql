-- Each partnership from both its sides.
SELECT unnest([athlete_a, athlete_b]) AS athlete_id, unnest([athlete_b, athlete_a]) AS partner_id
FROM {{meeting_counts}}
WHERE meetings >= 2
