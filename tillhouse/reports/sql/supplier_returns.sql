SELECT s.supplier_id, supplier_name, financial_year, count(*) AS transactions,
    coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS units_sold,
    -coalesce(sum(quantity) FILTER (quantity < 0), 0)::BIGINT AS units_returned,
    -coalesce(sum(revenue_aud) FILTER (quantity < 0), 0)::DECIMAL(22,2) AS refunded_aud,
    ${exact2: 100 * units_returned / units_sold} AS return_rate_pct
FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product p USING (product_key)
JOIN dim_supplier s ON upper(rtrim(s.supplier_id, ' ')) = upper(rtrim(p.supplier_id, ' '))
GROUP BY s.supplier_id, supplier_name, financial_year
