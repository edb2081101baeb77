SELECT list.response_id, list.account_id, list.fetched_at,
       profile.response_id AS profile_response_id, profile.fetched_at AS profile_fetched_at
FROM (FROM responses WHERE endpoint = 'activities' AND status = 200) list
LEFT JOIN (FROM responses WHERE endpoint = 'athlete' AND status = 200) profile
       ON profile.account_id = list.account_id
      AND profile.fetched_at BETWEEN list.fetched_at AND list.fetched_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY list.response_id ORDER BY profile.fetched_at, profile.response_id) = 1
