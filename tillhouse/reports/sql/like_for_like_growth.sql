WITH months AS (
    SELECT store_key, state, year, month, sum(revenue_aud) AS revenue
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
)
SELECT c.year, c.state, sum(c.revenue)::DECIMAL(22,2) AS total_revenue,
    count(DISTINCT p.store_key) AS comparable_stores,
    sum(if(p.store_key IS NULL, 0, c.revenue))::DECIMAL(22,2) AS comparable_revenue,
    coalesce(sum(p.revenue), 0)::DECIMAL(22,2) AS prior_comparable_revenue,
    ${exact2: 100 * (comparable_revenue - prior_comparable_revenue) / prior_comparable_revenue} AS growth_pct
FROM months c LEFT JOIN months p ON p.store_key = c.store_key AND p.month = c.month AND p.year = c.year::INT - 1
GROUP BY c.year, c.state
