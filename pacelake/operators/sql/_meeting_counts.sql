-- The pairs of athletes who start within 300 seconds and 200 metres of each other.
WITH starts AS (
    SELECT athlete_id, activity_id, start_time, start_date,
           radians(activity_begin_latitude) AS y, radians(activity_begin_longitude) AS x
    FROM {{dated_activities}}
    WHERE has_begin
)
SELECT a.athlete_id AS athlete_a, b.athlete_id AS athlete_b,
       count(DISTINCT (a.activity_id, b.activity_id)) AS meetings,
       min(a.start_date) AS first_date, max(a.start_date) AS last_date
FROM starts a
JOIN starts b ON b.start_time BETWEEN a.start_time - INTERVAL 300 SECOND AND a.start_time + INTERVAL 300 SECOND
WHERE sign(CAST(b.athlete_id AS HUGEINT) - a.athlete_id) = 1
  AND 2 * 6371000 * asin(least(1, sqrt(
          sin((b.y - a.y) / 2) ^ 2 + cos(a.y) * cos(b.y) * sin((b.x - a.x) / 2) ^ 2))) <= 200
GROUP BY ALL
