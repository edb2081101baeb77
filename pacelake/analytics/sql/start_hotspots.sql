WITH RECURSIVE busy AS MATERIALIZED (
    SELECT floor(1000 * activity_begin_latitude)::INTEGER AS cell_y,
           floor(1000 * activity_begin_longitude)::INTEGER AS cell_x, count(*) AS activity_count
    FROM {{activities}}
    WHERE has_begin
    GROUP BY ALL
    HAVING activity_count >= 5
),
linked AS (
    SELECT *, [cell_y, cell_x] AS other FROM busy
    UNION
    SELECT busy.*, other
    FROM linked JOIN busy ON abs(busy.cell_y - linked.cell_y) <= 1 AND abs(busy.cell_x - linked.cell_x) <= 1
)
SELECT cell_y, cell_x, activity_count, min(other)[1] AS hotspot_y, min(other)[2] AS hotspot_x,
       count(*) OVER hotspot AS hotspot_cells, CAST(sum(activity_count) OVER hotspot AS BIGINT) AS hotspot_activities
FROM linked
GROUP BY cell_y, cell_x, activity_count
WINDOW hotspot AS (PARTITION BY min(other))
