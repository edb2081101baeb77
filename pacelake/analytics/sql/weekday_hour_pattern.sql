SELECT activity_type, isodow(start_date)::INTEGER AS start_weekday, hour(start_time)::INTEGER AS start_hour,
       count(*) AS activity_count, count(*) / sum(count(*)) OVER (PARTITION BY activity_type) AS share,
       median(activity_duration_seconds) FILTER (activity_duration_seconds > 0) AS median_seconds
FROM {{dated_activities}}
GROUP BY activity_type, start_weekday, start_hour
