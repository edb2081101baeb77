SELECT term, activity_id, athlete_id, activity_name, start_time
FROM {{dated_activities}}
JOIN (VALUES ('hill'), ('''s loop'), ('100%')) terms (term)
  ON contains(translate(activity_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), term)
WHERE start_date BETWEEN DATE '2023-01-01' AND DATE '2024-06-30'
