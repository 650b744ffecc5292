WITH figures AS (
    SELECT year, grain, member, count(*) AS transactions, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud,
        ${exact2: 100 * sum(gross_profit_aud) / sum(revenue_aud)} AS gross_margin_pct,
        ${exact2: sum(revenue_aud) / count(*)} AS avg_basket_size
    FROM (
        SELECT *, unnest(['total', 'month', 'category', 'state', 'channel']) AS grain,
            unnest(['ALL', month_name, category, state, channel]) AS member
        FROM ${star_sales}
    )
    GROUP BY ALL
)
SELECT c.*, p.revenue_aud AS prior_year_revenue,
    ${exact2: 100 * (c.revenue_aud - p.revenue_aud) / p.revenue_aud} AS revenue_growth_pct
FROM figures c LEFT JOIN figures p ON p.year = c.year::INT - 1 AND p.grain = c.grain AND p.member = c.member
