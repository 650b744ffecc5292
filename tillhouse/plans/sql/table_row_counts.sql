SELECT 'stg_date' AS table_name, count(*) AS row_count FROM stg_date
UNION ALL SELECT 'stg_supplier', count(*) FROM stg_supplier
UNION ALL SELECT 'stg_product', count(*) FROM stg_product
UNION ALL SELECT 'stg_store', count(*) FROM stg_store
UNION ALL SELECT 'stg_sales', count(*) FROM stg_sales
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_supplier', count(*) FROM dim_supplier
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
UNION ALL SELECT 'dq_log', count(*) FROM dq_log
