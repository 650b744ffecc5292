WITH judged AS (
    SELECT table_name, count(*) FILTER (valid) AS valid_rows, count(DISTINCT id) FILTER (valid) AS ids
    FROM ${staged_ids}
    GROUP BY table_name
),
-- An id's first valid sale is the only one offered to the load, even if a later one could have been loaded.
clean_sales AS (SELECT raw.* FROM (SELECT DISTINCT ON (id) raw FROM ${typed_sales} WHERE valid ORDER BY arrival)),
all_sales AS (
    WITH stg_sales AS (FROM clean_sales)
    SELECT revenue_aud FROM fact_sales UNION ALL SELECT revenue_aud FROM ${sales_added_by_transform}
)
SELECT table_name, staged_rows, staged_rows - coalesce(valid_rows, 0) AS invalid_rows,
    coalesce(valid_rows - ids, 0) AS surplus_rows, coalesce(ids, 0) AS clean_rows, true AS committed,
    if(table_name = 'fact_sales', (SELECT count(*) FROM all_sales), rows_after) AS rows_after,
    if(table_name = 'fact_sales', (SELECT sum(revenue_aud) FROM all_sales), NULL)::DECIMAL(22,2) AS revenue_after
FROM ${warehouse_transform} LEFT JOIN judged USING (table_name)
