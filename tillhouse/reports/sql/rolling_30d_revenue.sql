WITH days AS (
    SELECT store_id, category, full_date, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud FROM ${star_sales} GROUP BY ALL
)
SELECT c.*, sum(p.revenue_aud)::DECIMAL(22,2) AS rolling_30d_revenue, count(*)::INT AS trading_days
FROM days c
JOIN days p ON p.store_id = c.store_id AND p.category = c.category AND c.full_date - p.full_date BETWEEN 0 AND 29
GROUP BY ALL
