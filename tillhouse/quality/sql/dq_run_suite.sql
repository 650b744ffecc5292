WITH sales(n) AS (SELECT count(*) FROM fact_sales),
failures AS (SELECT check_no FROM ${dq_failed_rows}),
calendar AS (SELECT max(full_date) - min(full_date) + 1 AS days, count(*) AS n FROM dim_date),
results(check_no, check_name, table_name, check_type, records_checked, records_failed, details) AS (VALUES
    (1, 'NULL check on critical columns', 'fact_sales', 'NULL_CHECK', (FROM sales),
        (SELECT count(*) - count(sale_id || date_key || product_key || store_key || revenue_aud || quantity)
            FROM fact_sales),
        'Fails where sale_id IS NULL OR date_key IS NULL OR product_key IS NULL OR store_key IS NULL'
            || ' OR revenue_aud IS NULL OR quantity IS NULL'),
    (2, 'Duplicate sale_id check', 'fact_sales', 'DUPLICATE', (FROM sales),
        (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n
            FROM fact_sales GROUP BY upper(rtrim(sale_id, ' ')))),
        'Counts the values of sale_id that occur more than once'),
    (3, 'Orphan date_key check', 'fact_sales', 'REF_INTEGRITY', (FROM sales),
        (SELECT count(*) FROM failures WHERE check_no = 3), 'Fails where date_key has no row in dim_date'),
    (4, 'Orphan product_key check', 'fact_sales', 'REF_INTEGRITY', (FROM sales),
        (SELECT count(*) FROM failures WHERE check_no = 4), 'Fails where product_key has no row in dim_product'),
    (5, 'Negative revenue check', 'fact_sales', 'BUSINESS_RULE', (FROM sales),
        (SELECT count(*) FROM failures WHERE check_no = 5), 'Fails where revenue_aud < 0'),
    (6, 'Zero/negative quantity check', 'fact_sales', 'BUSINESS_RULE', (FROM sales),
        (SELECT count(*) FROM failures WHERE check_no = 6), 'Fails where quantity <= 0'),
    (7, 'Discount % range check', 'fact_sales', 'BUSINESS_RULE', (FROM sales),
        (SELECT count(*) FROM failures WHERE check_no = 7), 'Fails where discount_pct NOT BETWEEN 0 AND 100'),
    (8, 'Cost < Price check', 'dim_product', 'BUSINESS_RULE', (SELECT count(*) FROM dim_product),
        (SELECT count(*) FROM ${loss_making_products}), 'Fails where unit_cost_aud >= unit_price_aud'),
    (9, 'Date dimension completeness', 'dim_date', 'ROW_COUNT', (SELECT days FROM calendar),
        (SELECT days - n FROM calendar), (SELECT n || ' rows cover a span of ' || days || ' days' FROM calendar)),
    (10, 'Supplier reliability score range', 'dim_supplier', 'BUSINESS_RULE', (SELECT count(*) FROM dim_supplier),
        (SELECT count(*) FILTER (reliability_score NOT BETWEEN 0 AND 1) FROM dim_supplier),
        'Fails where reliability_score NOT BETWEEN 0 AND 1')
)
SELECT check_no, check_name, 'dw.' || table_name AS table_name, check_type,
    if(records_failed = 0, 'PASS', if(check_no = 8, 'WARN', 'FAIL')) AS status, records_checked, records_failed, details
FROM results
