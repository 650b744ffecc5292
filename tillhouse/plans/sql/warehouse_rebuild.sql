WITH dates AS (SELECT DISTINCT date_key FROM ${typed_dates} WHERE valid),
products AS (SELECT DISTINCT id FROM ${typed_products} WHERE valid),
stores AS (SELECT DISTINCT id FROM ${typed_stores} WHERE valid),
sales AS (
    SELECT DISTINCT ON (id) revenue_aud FROM ${typed_sales}
    WHERE valid AND date_key IN (FROM dates) AND upper(product_id) IN (FROM products)
        AND upper(store_id) IN (FROM stores)
    ORDER BY arrival
),
numbered(table_name, n, revenue) AS (
    SELECT 'fact_sales', count(*), sum(revenue_aud) FROM sales
    UNION ALL SELECT 'dim_supplier', count(DISTINCT id), NULL FROM ${typed_suppliers} WHERE valid
    UNION ALL SELECT 'dim_product', count(*), NULL FROM products
    UNION ALL SELECT 'dim_store', count(*), NULL FROM stores
    UNION ALL SELECT 'dq_log', 0, NULL
)
SELECT table_name, n AS row_count, if(n > 0, 1, NULL)::BIGINT AS min_key, nullif(n, 0) AS max_key,
    revenue::DECIMAL(22,2) AS revenue_aud
FROM numbered
UNION ALL
SELECT 'dim_date', count(*), min(date_key), max(date_key), NULL FROM dates
