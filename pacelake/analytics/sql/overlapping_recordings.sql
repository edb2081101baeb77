WITH spans AS (
    SELECT athlete_id, activity_id, min(start_time) AS opens,
           max(start_time + to_seconds(activity_duration_seconds)) AS closes
    FROM {{dated_activities}}
    WHERE activity_duration_seconds > 0
    GROUP BY ALL
)
SELECT athlete_id, this.activity_id, this.opens AS start_time, other.activity_id AS other_activity_id,
       date_diff('second', this.opens, least(this.closes, other.closes)) AS overlap_seconds
FROM spans this JOIN spans other USING (athlete_id)
WHERE this.opens < other.closes AND (other.opens, other.activity_id) < (this.opens, this.activity_id)
QUALIFY row_number() OVER (PARTITION BY athlete_id, this.activity_id ORDER BY other.closes DESC, other.activity_id) = 1
