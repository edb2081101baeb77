WITH starts AS (
    SELECT athlete_id, activity_type, cells_per_degree,
           floor(activity_begin_latitude * cells_per_degree)::INTEGER AS cell_y,
           floor(activity_begin_longitude * cells_per_degree)::INTEGER AS cell_x,
           count(activity_type) OVER (PARTITION BY cells_per_degree, cell_y, cell_x, activity_type) AS frequency
    FROM (SELECT *, unnest([1, 10, 100]) AS cells_per_degree FROM {{activities}} WHERE has_begin)
)
SELECT cells_per_degree, cell_y, cell_x, count(*) AS activity_count, count(DISTINCT athlete_id) AS athletes,
       first(activity_type ORDER BY frequency DESC, activity_type) AS top_type
FROM starts
GROUP BY cells_per_degree, cell_y, cell_x
