SELECT endpoint, member.key AS key_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type)
       END AS json_type,
       count(*) AS record_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM {{records}}, json_each(record) member
WHERE json_type(record) = 'OBJECT'
GROUP BY ALL
