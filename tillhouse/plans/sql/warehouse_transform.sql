SELECT *, staged_rows - inserted - updated AS skipped, rows_before + inserted AS rows_after
FROM (
    SELECT table_name, row_count AS rows_before, count(valid) AS staged_rows,
        if(table_name = 'fact_sales', (SELECT count(*) FROM ${sales_added_by_transform}),
            count(DISTINCT id) FILTER (valid AND NOT is_stored)) AS inserted,
        count(DISTINCT id) FILTER (valid AND is_stored AND table_name NOT IN ('dim_date', 'fact_sales')) AS updated
    FROM ${table_row_counts} LEFT JOIN ${staged_ids} USING (table_name)
    WHERE table_name SIMILAR TO '(dim|fact)_.*'
    GROUP BY table_name, row_count
)
