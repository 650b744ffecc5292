WITH sales AS ${star_sales}
SELECT year, month, month_name, category, state, sum(revenue_aud)::DECIMAL(22,2) AS current_revenue, prior_year_revenue,
    (current_revenue - prior_year_revenue)::DECIMAL(22,2) AS revenue_variance,
    ${exact2: 100 * revenue_variance / prior_year_revenue} AS revenue_growth_pct,
    sum(gross_profit_aud)::DECIMAL(22,2) AS current_gp, count(*) AS current_transactions
FROM sales
LEFT JOIN (
    SELECT year::INT + 1 AS year, month, category, state, sum(revenue_aud)::DECIMAL(22,2) AS prior_year_revenue
    FROM sales GROUP BY ALL
) USING (year, month, category, state)
GROUP BY year, month, month_name, category, state, prior_year_revenue
