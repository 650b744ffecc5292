WITH staged AS (
    UNPIVOT (
        SELECT 'dim_date' AS table_name, month_name, quarter, financial_year, day_of_week, season FROM stg_date
        UNION ALL BY NAME SELECT 'dim_supplier' AS table_name, country, category FROM stg_supplier
        UNION ALL BY NAME
        SELECT 'dim_product' AS table_name, category, subcategory, brand, country_of_origin FROM stg_product
        UNION ALL BY NAME SELECT 'dim_store' AS table_name, city, state, store_type FROM stg_store
        UNION ALL BY NAME SELECT 'fact_sales' AS table_name, channel, payment_method FROM stg_sales
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE text
),
stored AS (
    UNPIVOT (
        SELECT 'dim_date' AS table_name, month_name, quarter, financial_year, day_of_week, season FROM dim_date
        UNION BY NAME SELECT 'dim_supplier' AS table_name, country, category FROM dim_supplier
        UNION BY NAME
        SELECT 'dim_product' AS table_name, category, subcategory, brand, country_of_origin FROM dim_product
        UNION BY NAME SELECT 'dim_store' AS table_name, city, state, store_type FROM dim_store
        UNION BY NAME SELECT 'fact_sales' AS table_name, channel, payment_method FROM fact_sales
    ) ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE text
)
SELECT table_name, column_name, spelling,
    coalesce(known, min(spelling) OVER (PARTITION BY table_name, column_name, label)) AS folded,
    known IS NOT NULL AS is_known, staged_rows
FROM (
    SELECT table_name, column_name, rtrim(text, ' ') AS spelling, upper(spelling) AS label, count(*) AS staged_rows
    FROM staged WHERE spelling <> '' GROUP BY ALL
)
LEFT JOIN (
    SELECT table_name, column_name, upper(rtrim(text, ' ')) AS label, min(text) AS known FROM stored GROUP BY ALL
) USING (table_name, column_name, label)
