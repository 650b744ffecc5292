WITH months AS (
    SELECT store_id, date_trunc('month', full_date)::DATE AS month_start, year(full_date - INTERVAL 6 MONTH) AS opened,
        sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
)
SELECT c.store_id, c.month_start, c.revenue_aud,
    (sum(p.revenue_aud) FILTER (p.opened = c.opened AND p.month_start <= c.month_start))::DECIMAL(22,2) AS ytd_revenue,
    (sum(p.revenue_aud) FILTER (p.opened = c.opened - 1 AND p.month_start <= c.month_start - INTERVAL 1 YEAR))
        ::DECIMAL(22,2) AS prior_ytd_revenue,
    ${exact2: 100 * (ytd_revenue - prior_ytd_revenue) / prior_ytd_revenue} AS ytd_growth_pct
FROM months c JOIN months p USING (store_id)
GROUP BY c.store_id, c.month_start, c.revenue_aud
