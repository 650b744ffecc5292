WITH months AS (
    SELECT category, channel, year, month, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT c.*, count(*)::INT AS months_present, ${exact2: sum(p.revenue_aud) / count(*)} AS rolling_3m_avg_revenue
FROM months c
JOIN months p ON p.category = c.category AND p.channel = c.channel
    AND (c.year::INT - p.year) * 12 + c.month - p.month BETWEEN 0 AND 2
GROUP BY ALL
