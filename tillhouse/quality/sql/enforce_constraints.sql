-- A snapshot's required columns, lengths and unique keys hold, which leaves the foreign keys.
SELECT 'fact_sales' AS table_name, 'foreign_key' AS "constraint", link[6:] || '_key' AS column_name,
    sum(child_rows)::BIGINT AS row_count
FROM ${orphan_references}
WHERE link LIKE 'sale_%'
GROUP BY link
