-- The rows, nulls and extremes of every warehouse column, from its values in ascending order.
WITH columns AS (
    SELECT 'dim_date' AS table_name, * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM dim_date)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_supplier', * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM dim_supplier)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_product', * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM dim_product)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dim_store', * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM dim_store)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_sales', * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM fact_sales)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'dq_log', * FROM (SELECT list(COLUMNS(*)::TEXT ORDER BY COLUMNS(*)) FROM dq_log)
    UNPIVOT INCLUDE NULLS (cells FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(len(cells), 0) AS row_count,
    row_count - coalesce(list_count(cells), 0) AS null_count,
    cells[1] AS min_value, cells[list_count(cells)] AS max_value
FROM columns
