-- Every response with its parsed `document` and its `fault`, null if it is good.
SELECT *,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status <> 200 THEN 'http_status'
            WHEN document IS NULL THEN 'not_json'
            WHEN json_type(document) <> if(endpoint = 'activities', 'ARRAY', 'OBJECT') THEN 'wrong_shape'
       END AS fault
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM responses)
