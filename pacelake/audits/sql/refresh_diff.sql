WITH fresh AS (SELECT * EXCLUDE (response_id, record_index) FROM {{valid_activities}} WHERE activity_id IS NOT NULL),
differing AS (
    SELECT DISTINCT activity_id
    FROM ((FROM fresh EXCEPT FROM stored_activities) UNION ALL (FROM stored_activities EXCEPT FROM fresh))
),
counted AS (
    SELECT activity_id,
           (SELECT count(*) FROM stored_activities s WHERE s.activity_id = d.activity_id) AS old_rows,
           (SELECT count(*) FROM fresh f WHERE f.activity_id = d.activity_id) AS new_rows
    FROM differing d
)
SELECT activity_id, CASE 0 WHEN old_rows THEN 'added' WHEN new_rows THEN 'removed' ELSE 'changed' END AS change_kind,
       old_rows, new_rows
FROM counted
