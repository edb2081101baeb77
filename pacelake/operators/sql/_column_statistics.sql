-- Statistics and types per load and column. The statement that uses this defines `cells`: each
-- value as `text`, null ones too, with its `table_name`, `load` and `column_name`.
WITH families AS (
    SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal,
           CASE WHEN data_type = 'BOOLEAN' THEN 'boolean'
                WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT') THEN 'integer'
                WHEN regexp_full_match(data_type, 'FLOAT|DOUBLE|DECIMAL\(.*\)') THEN 'fraction'
                WHEN data_type = 'VARCHAR' THEN 'text'
                ELSE 'other'
           END AS family
    FROM information_schema.columns
),
present AS (
    SELECT * REPLACE (if(family = 'fraction' AND text LIKE '%nan', NULL, text) AS text)
    FROM cells JOIN families USING (table_name, column_name)
),
measured AS (
    SELECT table_name, load, column_name, ordinal, family,
           count(*) - count(text) AS missing_count,
           count(text) AS value_count,
           bool_and(regexp_full_match(text, '(-?0|1)(\.0+)?')) FILTER (family IN ('integer', 'fraction')) AS is_binary,
           min(TRY_CAST(text AS BIGINT)) FILTER (family = 'integer') AS min_integer,
           max(TRY_CAST(text AS BIGINT)) FILTER (family = 'integer') AS max_integer,
           CAST(max(length(ltrim(text, '-'))) FILTER (family = 'integer') AS INTEGER) AS max_digits,
           CAST(max(length(text)) FILTER (family = 'text') AS INTEGER) AS max_length
    FROM present
    GROUP BY table_name, load, column_name, ordinal, family
)
SELECT *,
       CASE WHEN value_count = 0 OR family = 'other' THEN 'VARCHAR(255)'
            WHEN family = 'boolean' THEN 'BOOLEAN'
            WHEN family = 'integer' THEN if(max_digits > 9, 'BIGINT', 'INTEGER')
            WHEN family = 'fraction' THEN 'FLOAT'
            ELSE 'VARCHAR(' || greatest(max_length, 1) || ')'
       END AS sql_type_keeping_numbers,
       if(is_binary, 'BOOLEAN', sql_type_keeping_numbers) AS sql_type
FROM measured
