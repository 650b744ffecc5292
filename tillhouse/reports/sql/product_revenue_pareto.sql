SELECT product_id, category, revenue_aud, (sum(revenue_aud) OVER down)::DECIMAL(22,2) AS cumulative_revenue,
    ${exact2: 100 * cumulative_revenue / sum(revenue_aud) OVER ()}::DECIMAL(5,2) AS cumulative_pct,
    CASE
        WHEN cumulative_revenue - sum(revenue_aud) OVER ties < 0.80 * sum(revenue_aud) OVER () THEN 'A'
        WHEN cumulative_revenue - sum(revenue_aud) OVER ties < 0.95 * sum(revenue_aud) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT product_id, category, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN dim_product USING (product_key)
    GROUP BY ALL
)
WHERE revenue_aud > 0
WINDOW down AS (ORDER BY revenue_aud DESC), ties AS (PARTITION BY revenue_aud)
