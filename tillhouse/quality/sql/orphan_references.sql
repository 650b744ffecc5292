SELECT link, missing_value, count(*) AS child_rows, coalesce(sum(revenue_aud), 0)::DECIMAL(22,2) AS revenue_aud
FROM (
    SELECT 'sale_date' AS link, date_key::TEXT AS missing_value, revenue_aud
    FROM fact_sales ANTI JOIN dim_date USING (date_key)
    UNION ALL
    SELECT 'sale_product', product_key::TEXT, revenue_aud FROM fact_sales ANTI JOIN dim_product USING (product_key)
    UNION ALL
    SELECT 'sale_store', store_key::TEXT, revenue_aud FROM fact_sales ANTI JOIN dim_store USING (store_key)
    UNION ALL
    SELECT 'product_supplier', upper(rtrim(p.supplier_id, ' ')),
        (SELECT sum(revenue_aud) FROM fact_sales f WHERE f.product_key = p.product_key)
    FROM dim_product p ANTI JOIN dim_supplier s ON upper(rtrim(p.supplier_id, ' ')) = upper(rtrim(s.supplier_id, ' '))
)
GROUP BY ALL
