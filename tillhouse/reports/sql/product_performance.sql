SELECT product_id, product_name, p.category, subcategory, brand, unit_cost_aud, unit_price_aud,
    try_cast(${exact2: 100 * (unit_price_aud - unit_cost_aud) / unit_price_aud} AS DECIMAL(5,2))
        AS catalogue_margin_pct,
    country_of_origin, supplier_name, country AS supplier_country, lead_time_days, reliability_score,
    coalesce(sales, 0) AS total_transactions, units::BIGINT AS total_units_sold,
    revenue::DECIMAL(22,2) AS total_revenue_aud, profit::DECIMAL(22,2) AS total_gross_profit_aud,
    ${exact2: 100 * profit / revenue} AS actual_margin_pct, ${exact2: discounts / sales} AS avg_discount_pct,
    lowest AS min_selling_price, highest AS max_selling_price,
    dense_rank() OVER (ORDER BY revenue DESC NULLS LAST) AS revenue_rank
FROM dim_product p
LEFT JOIN (
    SELECT product_key, count(*) AS sales, sum(quantity) AS units, sum(revenue_aud) AS revenue,
        sum(gross_profit_aud) AS profit, sum(discount_pct) AS discounts, min(net_unit_price) AS lowest,
        max(net_unit_price) AS highest
    FROM fact_sales
    GROUP BY product_key
) USING (product_key)
LEFT JOIN dim_supplier s ON upper(rtrim(s.supplier_id, ' ')) = upper(rtrim(p.supplier_id, ' '))
