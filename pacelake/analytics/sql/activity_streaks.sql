WITH days AS (SELECT DISTINCT athlete_id, start_date AS day FROM {{dated_activities}}),
firsts AS (SELECT athlete_id, day FROM days EXCEPT SELECT athlete_id, day + 1 FROM days),
lasts AS (SELECT athlete_id, day FROM days EXCEPT SELECT athlete_id, day - 1 FROM days),
runs AS (
    SELECT firsts.athlete_id, firsts.day AS first_day, lasts.day - firsts.day + 1 AS length,
           firsts.day - lag(lasts.day) OVER (PARTITION BY firsts.athlete_id ORDER BY firsts.day) - 1 AS rest
    FROM firsts ASOF JOIN lasts ON firsts.athlete_id = lasts.athlete_id AND firsts.day <= lasts.day
)
SELECT athlete_id, sum(length)::INTEGER AS active_days, count(*)::INTEGER AS streak_count,
       max(length)::INTEGER AS longest_streak, first(first_day ORDER BY length DESC, first_day) AS longest_streak_start,
       coalesce(max(rest), 0)::INTEGER AS longest_break
FROM runs
GROUP BY athlete_id
