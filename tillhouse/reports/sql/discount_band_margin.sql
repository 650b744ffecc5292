SELECT category,
    CASE WHEN discount_pct > 100 THEN 'invalid' WHEN discount_pct > 25 THEN 'deep' WHEN discount_pct > 10 THEN 'medium'
        WHEN discount_pct > 0 THEN 'low' WHEN discount_pct = 0 THEN 'none' ELSE 'invalid' END AS band,
    count(*) AS transactions, sum(quantity)::BIGINT AS units_sold, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud,
    sum(quantity * (f.unit_price_aud::DECIMAL(22,2) - net_unit_price))::DECIMAL(22,2) AS discount_given_aud,
    ${exact2: sum(quantity) / count(*)} AS units_per_sale,
    ${exact2: 100 * sum(gross_profit_aud) / sum(revenue_aud)} AS gross_margin_pct
FROM fact_sales f JOIN dim_product USING (product_key)
GROUP BY ALL
