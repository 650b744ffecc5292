WITH recent AS (
    SELECT product_key, quantity
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE quantity > 0
    QUALIFY max(full_date) OVER () - full_date < 365
)
SELECT d.product_id, d.unit_price_aud, s.unit_price_aud AS new_price_aud,
    d.unit_cost_aud, s.unit_cost_aud AS new_cost_aud,
    try_cast(${exact2: 100 * (d.unit_price_aud - d.unit_cost_aud) / d.unit_price_aud} AS DECIMAL(5,2)) AS margin_pct,
    try_cast(${exact2: 100 * (new_price_aud - new_cost_aud) / new_price_aud} AS DECIMAL(5,2)) AS new_margin_pct,
    coalesce(units, 0)::BIGINT AS recent_units,
    (recent_units * (new_price_aud - d.unit_price_aud))::DECIMAL(22,2) AS revenue_change_aud,
    (revenue_change_aud - recent_units * (new_cost_aud - d.unit_cost_aud))::DECIMAL(22,2) AS profit_change_aud
FROM (SELECT DISTINCT ON (id) * FROM ${typed_products} WHERE valid ORDER BY arrival DESC) s
JOIN dim_product d ON id = upper(rtrim(d.product_id, ' '))
LEFT JOIN (SELECT product_key, sum(quantity) AS units FROM recent GROUP BY ALL) USING (product_key)
WHERE (s.unit_price_aud, s.unit_cost_aud) <> (d.unit_price_aud, d.unit_cost_aud)
