WITH history AS (
    SELECT *, row_number() OVER newest_first AS age, count(*) FILTER (status = 200) OVER newest_first AS successes_since
    FROM responses
    WINDOW newest_first AS (PARTITION BY account_id, endpoint ORDER BY fetched_at DESC, response_id DESC)
)
SELECT account_id, endpoint, count(response_id) AS attempts, max(status) FILTER (age = 1) AS last_status,
       max(fetched_at) FILTER (status = 200) AS last_ok_at, count(*) FILTER (successes_since = 0) AS failures_since,
       CASE WHEN coalesce(access_token, '') = '' THEN 'missing'
            WHEN expires_at IS NULL THEN 'unknown'
            WHEN expires_at < 1735689600 THEN 'expired'
            ELSE 'live'
       END AS token_state
FROM (SELECT *, unnest(['activities', 'athlete']) AS endpoint FROM accounts)
LEFT JOIN history USING (account_id, endpoint)
GROUP BY account_id, endpoint, token_state
