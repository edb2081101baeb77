-- The accounts after renewing at the start of 2025, and whether they may fetch.
WITH in_force AS (
    SELECT *, TRY_CAST(body AS JSON) AS document FROM token_answers WHERE valid_from <= 1735689600
    QUALIFY row_number() OVER (PARTITION BY refresh_token ORDER BY valid_from DESC, answer_id DESC) = 1
)
SELECT account_id, athlete_id,
       CASE WHEN coalesce(access_token, '') = '' OR accounts.expires_at >= 1735689600 THEN 'not_due'
            WHEN coalesce(refresh_token, '') = '' THEN 'skipped'
            WHEN answer_id IS NOT NULL AND status IS NULL THEN 'failed'
            WHEN status = 200 AND json_type(document, '$.access_token') = 'VARCHAR'
                 AND (document ->> '$.access_token') <> '' THEN 'renewed'
            ELSE 'refused'
       END AS renewal,
       CASE WHEN renewal <> 'renewed' THEN accounts.expires_at
            WHEN json_type(document, '$.expires_at') LIKE '%BIGINT' THEN TRY_CAST(document ->> '$.expires_at' AS BIGINT)
       END AS expires_at,
       coalesce(access_token, '') <> '' AND renewal IN ('renewed', 'not_due') AS may_fetch
FROM accounts LEFT JOIN refresh_tokens USING (account_id) LEFT JOIN in_force USING (refresh_token)
