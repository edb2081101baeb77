SELECT account_id, endpoint,
       CASE WHEN coalesce(access_token, '') = '' THEN 'skipped'
            WHEN response_id IS NOT NULL AND latest.status IS NULL THEN 'failed'
            ELSE 'answered'
       END AS outcome,
       CASE WHEN outcome = 'answered' THEN coalesce(latest.status, 404) END AS status,
       CASE WHEN outcome = 'answered' THEN latest.body END AS body
FROM (SELECT *, unnest(['activities', 'athlete']) AS endpoint FROM accounts)
LEFT JOIN {{latest_responses}} latest USING (account_id, endpoint)
