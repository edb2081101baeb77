SELECT response_id, account_id, endpoint, status, body, fault AS reason,
       CASE WHEN json_type(document, '$.message') = 'VARCHAR' THEN document ->> '$.message' END AS message
FROM {{judged_responses}}
WHERE fault IS NOT NULL
