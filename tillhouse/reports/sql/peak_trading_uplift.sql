WITH days AS (
    SELECT date_key, year,
        CASE WHEN month = 12 THEN if(day = 26, 'boxing_day', 'christmas') WHEN month = 6 THEN 'eofy'
            WHEN month IN (1, 2) THEN 'back_to_school' ELSE 'ordinary' END AS period,
        count(*) OVER (PARTITION BY year, period) AS day_count
    FROM dim_date
),
periods AS (
    SELECT year, category, period, day_count, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN days USING (date_key) JOIN dim_product USING (product_key)
    GROUP BY ALL
)
SELECT p.*, ${exact2: p.revenue_aud / p.day_count} AS revenue_per_day,
    ${exact2: 100 * (p.revenue_aud * o.day_count - o.revenue_aud * p.day_count) / o.revenue_aud * p.day_count}
        AS uplift_pct
FROM periods p LEFT JOIN periods o ON o.year = p.year AND o.category = p.category AND o.period = 'ordinary'
