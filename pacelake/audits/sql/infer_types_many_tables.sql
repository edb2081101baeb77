WITH cells (table_name, load, column_name, text) AS (
    SELECT 'region', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM region)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'nation', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM nation)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'supplier', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM supplier)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'part', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM part)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'orders', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'lineitem', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM lineitem)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'events', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM events)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'documents', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM documents)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'embeddings', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM embeddings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'pages', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM pages)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'benchmark', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM benchmark)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'labels', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM labels)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'conversations', 1, * FROM (SELECT COLUMNS(*)::VARCHAR FROM conversations)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, ordinal, value_count, sql_type FROM {{column_statistics}}
