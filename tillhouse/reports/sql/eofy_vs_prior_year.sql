WITH closing AS (
    SELECT year, category, state, count(*) AS transactions, sum(revenue_aud)::DECIMAL(22,2) AS eofy_revenue
    FROM ${star_sales} WHERE is_eofy_month GROUP BY ALL
)
SELECT c.*, p.eofy_revenue AS prior_eofy_revenue, (c.eofy_revenue - p.eofy_revenue)::DECIMAL(22,2) AS revenue_variance,
    ${exact2: 100 * revenue_variance / p.eofy_revenue} AS revenue_growth_pct
FROM closing c LEFT JOIN closing p ON p.year = c.year::INT - 1 AND p.category = c.category AND p.state = c.state
