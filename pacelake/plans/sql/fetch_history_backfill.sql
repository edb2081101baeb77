SELECT account_id, if(access_token <> '', outcome, 'skipped') AS outcome, if(access_token <> '', page, NULL) AS last_page
FROM accounts JOIN {{walked_pages}} USING (account_id)
WHERE outcome <> 'filled'
