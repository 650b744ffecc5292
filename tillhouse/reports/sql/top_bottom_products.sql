WITH yearly AS (
    SELECT financial_year, category, product_id, product_name, sum(quantity)::BIGINT AS units_sold,
        sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT financial_year, category, side, place::INT AS revenue_rank, product_id, product_name, units_sold, revenue_aud
FROM (
    SELECT *, 'top' AS side, dense_rank() OVER (PARTITION BY financial_year, category ORDER BY revenue_aud DESC)
        AS place
    FROM yearly
    UNION ALL
    SELECT *, 'bottom', dense_rank() OVER (PARTITION BY financial_year, category ORDER BY revenue_aud) FROM yearly
)
WHERE place <= 10
