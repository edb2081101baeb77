WITH RECURSIVE partners AS MATERIALIZED {{partners}},
linked AS (
    SELECT athlete_id, athlete_id AS other_id FROM partners
    UNION
    SELECT partner_id, other_id FROM linked JOIN partners USING (athlete_id) WHERE other_id < partner_id
)
SELECT athlete_id, min(other_id) AS group_id, count(*) OVER (PARTITION BY min(other_id)) AS group_size,
       (SELECT count(*) FROM partners p WHERE p.athlete_id = l.athlete_id) AS partner_count
FROM linked l
GROUP BY athlete_id
