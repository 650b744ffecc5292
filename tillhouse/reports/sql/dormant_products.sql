WITH sales AS (
    SELECT product_key, full_date, max(full_date) OVER () - full_date AS age
    FROM fact_sales JOIN dim_date USING (date_key)
    WHERE quantity > 0
)
SELECT product_id, category,
    CASE WHEN NOT is_active THEN 'inactive_selling' WHEN count(age) = 0 THEN 'never_sold' ELSE 'dormant' END AS finding,
    max(full_date) AS last_sold, min(age)::INT AS idle_days, count(*) FILTER (age <= 89) AS recent_sales
FROM dim_product LEFT JOIN sales USING (product_key)
GROUP BY product_id, category, is_active
HAVING is_active = (recent_sales = 0)
