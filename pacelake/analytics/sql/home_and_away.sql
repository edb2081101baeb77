WITH starts AS (
    SELECT athlete_id, activity_begin_latitude AS y, activity_begin_longitude AS x FROM {{activities}} WHERE has_begin
),
homes AS (
    SELECT athlete_id, floor(100 * y)::INTEGER AS cell_y, floor(100 * x)::INTEGER AS cell_x, count(*) AS home_count
    FROM starts
    GROUP BY athlete_id, cell_y, cell_x
    QUALIFY row_number() OVER (PARTITION BY athlete_id ORDER BY home_count DESC, cell_y, cell_x) = 1
),
measured AS (
    SELECT *, (cell_y + 0.5) / 100 AS home_y, (cell_x + 0.5) / 100 AS home_x,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(y - home_y) / 2) ^ 2
               + cos(radians(y)) * cos(radians(home_y)) * sin(radians(x - home_x) / 2) ^ 2))) AS metres
    FROM starts JOIN homes USING (athlete_id)
)
SELECT athlete_id, cell_y, cell_x, count(*) AS activity_count, home_count,
       count(*) FILTER (metres > 100000) AS away_count, max(metres) AS farthest_metres
FROM measured
GROUP BY athlete_id, cell_y, cell_x, home_count
