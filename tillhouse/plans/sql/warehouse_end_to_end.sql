-- The delivery stands in for the staging tables, and then the loaded tables for the stored ones.
WITH records AS (SELECT *, 0 AS load_datetime FROM ${delivery_records}),
stg_date(date_id, date, day, month, month_name, quarter, year, financial_year, week_of_year, day_of_week, is_weekend,
        is_public_holiday, is_eofy_month, season) AS (
    SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11], v[12], v[13], v[14], load_datetime
    FROM records WHERE feed = 'date'
),
stg_supplier(supplier_id, supplier_name, country, category, lead_time_days, reliability_score, contract_start,
        payment_terms_days, is_preferred) AS (
    SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], load_datetime FROM records WHERE feed = 'supplier'
),
stg_product(product_id, product_name, category, subcategory, brand, supplier_id, unit_cost_aud, unit_price_aud,
        weight_kg, country_of_origin, is_active) AS (
    SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], v[10], v[11], load_datetime
    FROM records WHERE feed = 'product'
),
stg_store(store_id, store_name, city, state, postcode, store_type, open_date, floor_area_sqm, is_active) AS (
    SELECT v[1], v[2], v[3], v[4], v[5], v[6], v[7], v[8], v[9], load_datetime FROM records WHERE feed = 'store'
),
stg_sales AS (SELECT * EXCLUDE (file_name), 0 AS load_datetime FROM ${csv_ingest_declared}),
dates AS ${load_dim_date},
suppliers AS ${merged_suppliers},
stores AS ${merged_stores},
products AS (
    SELECT m.*, coalesce(product_key::TEXT, 'new ' || upper(m.product_id)) AS product_key
    FROM ${merged_products} m LEFT JOIN dim_product USING (product_id)
),
all_sales AS (
    SELECT * REPLACE (product_key::TEXT AS product_key) FROM fact_sales
    UNION ALL BY NAME
    SELECT s.* EXCLUDE (product_id), product_key, 0 AS store_key
    FROM ${sales_added_by_transform} s JOIN products p ON upper(rtrim(p.product_id, ' ')) = upper(s.product_id)
),
checks AS (
    WITH fact_sales AS (FROM all_sales), dim_date AS (FROM dates), dim_product AS (FROM products),
        dim_supplier AS (FROM suppliers)
    FROM ${dq_run_suite}
),
tables(name, feed, row_count) AS (
    SELECT 'dim_date', 'date', count(*) FROM dates
    UNION ALL SELECT 'dim_supplier', 'supplier', count(*) FROM suppliers
    UNION ALL SELECT 'dim_product', 'product', count(*) FROM products
    UNION ALL SELECT 'dim_store', 'store', count(*) FROM stores
    UNION ALL SELECT 'fact_sales', 'sales', count(*) FROM all_sales
)
SELECT name AS table_name, (SELECT count(*) FROM records r WHERE r.feed = t.feed) AS staged_rows, row_count,
    count(status) AS checks_run, count(*) FILTER (status <> 'PASS') AS checks_not_passed,
    coalesce(sum(checks.records_failed), 0)::BIGINT AS records_failed
FROM tables t LEFT JOIN checks ON checks.table_name = 'dw.' || name
GROUP BY name, feed, row_count
