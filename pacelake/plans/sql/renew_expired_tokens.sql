SELECT account_id, renewal, expires_at FROM {{renewed_accounts}}
