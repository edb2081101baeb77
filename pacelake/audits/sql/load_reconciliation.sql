WITH verdicts AS (
    SELECT judged.*, record_index, record,
           (response_id, record_index) IN (SELECT (response_id, record_index) FROM {{field_problems}}) AS is_invalid
    FROM {{judged_responses}} judged LEFT JOIN {{records}} USING (response_id)
)
SELECT CAST(fetched_at AS DATE) AS fetch_date, endpoint,
       count(DISTINCT response_id) AS response_count,
       count(fault) AS bad_responses,
       count(*) FILTER (fault IS NULL AND record_index IS NULL) AS empty_responses,
       count(record_index) AS record_count,
       count(record_index) FILTER (NOT is_invalid) AS valid_records,
       count(record_index) FILTER (is_invalid) AS invalid_records,
       count(DISTINCT record ->> '$.id') FILTER (NOT is_invalid) AS distinct_ids,
       count(DISTINCT account_id) - count(DISTINCT account_id) FILTER (fault IS NULL) AS failed_accounts
FROM verdicts
GROUP BY fetch_date, endpoint
