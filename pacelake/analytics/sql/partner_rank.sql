WITH RECURSIVE partners AS MATERIALIZED {{partners}},
scores AS (
    SELECT 0 AS iteration, athlete_id, count(*) AS partner_count, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM partners
    GROUP BY athlete_id
    UNION ALL
    SELECT iteration + 1, partner_id, count(*), n, 0.15 / n + 0.85 * sum(score / partner_count)
    FROM scores JOIN partners USING (athlete_id)
    WHERE iteration < 20
    GROUP BY iteration, partner_id, n
)
SELECT athlete_id, partner_count, score FROM scores WHERE iteration = 20
