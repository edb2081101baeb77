SELECT time_bucket(INTERVAL 15 MINUTE, fetched_at) - to_minutes(minutes_earlier) AS window_start, endpoint,
       count(*) AS response_count, count(*) FILTER (status IS DISTINCT FROM 200) AS failed_count,
       count(*) FILTER (status = 429) AS throttled_count, failed_count / response_count AS failure_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_earlier FROM responses)
GROUP BY window_start, endpoint
