-- The last response of each account and endpoint.
SELECT * FROM responses
QUALIFY row_number() OVER (PARTITION BY account_id, endpoint ORDER BY fetched_at DESC, response_id DESC) = 1
