-- The records of all good responses.
SELECT response_id, account_id, endpoint, fetched_at,
       CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS record_index, unnest(elements) AS record
FROM (
    SELECT *, if(endpoint = 'activities', json_extract(document, '$[*]'), [document]) AS elements
    FROM {{judged_responses}}
    WHERE fault IS NULL
)
