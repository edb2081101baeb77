-- The last answer to each page of every account, with three tries each, up to the first page without records.
WITH tries AS (
    SELECT *, unnest([1, 2, 3]) AS try
    FROM (
        SELECT account_id, unnest(range(1, greatest(max(page), 0) + 2)) AS page
        FROM accounts LEFT JOIN history_pages USING (account_id)
        GROUP BY account_id
    )
),
answers AS (
    SELECT tries.*, answer_id, if(answer_id IS NULL, 200, status) AS status, if(answer_id IS NULL, '[]', body) AS body
    FROM tries
    LEFT JOIN history_pages recorded ON recorded.account_id = tries.account_id AND recorded.page = tries.page AND attempt <= try
    QUALIFY row_number() OVER (PARTITION BY tries.account_id, tries.page, try ORDER BY attempt DESC, answer_id DESC) = 1
),
settled AS (
    SELECT *,
           CASE WHEN status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
                THEN json_array_length(TRY_CAST(body AS JSON))
           END AS record_count,
           CASE WHEN record_count > 0 THEN 'filled'
                WHEN record_count = 0 THEN 'complete'
                WHEN status BETWEEN 400 AND 499 AND status NOT IN (408, 429) THEN 'denied'
                ELSE 'failed'
           END AS outcome
    FROM answers
    QUALIFY row_number() OVER (PARTITION BY account_id, page ORDER BY outcome = 'failed' AND try < 3, try) = 1
)
SELECT *, arg_min(outcome, page) FILTER (outcome <> 'filled') OVER (PARTITION BY account_id) AS closing
FROM settled
QUALIFY page <= min(page) FILTER (outcome <> 'filled') OVER (PARTITION BY account_id)
