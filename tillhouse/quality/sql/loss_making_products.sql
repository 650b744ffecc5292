SELECT product_id, product_name, unit_cost_aud, p.unit_price_aud, is_active,
    try_cast(${exact2: 100 * (p.unit_price_aud - unit_cost_aud) / p.unit_price_aud} AS DECIMAL(5,2)) AS margin_pct,
    count(sale_key) AS transactions, count(*) FILTER (quantity > 0 AND gross_profit_aud < 0) AS loss_sales,
    sum(if(quantity > 0, least(gross_profit_aud, 0), 0))::DECIMAL(22,2) AS loss_aud
FROM dim_product p LEFT JOIN fact_sales USING (product_key)
WHERE p.unit_price_aud <= unit_cost_aud
GROUP BY ALL
