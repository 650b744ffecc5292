WITH days AS (
    SELECT store_id, full_date, sum(revenue_aud)::DECIMAL(22,2) AS revenue_aud
    FROM fact_sales JOIN dim_date USING (date_key) JOIN dim_store USING (store_key)
    GROUP BY ALL
),
centred AS (
    SELECT *, quantile_disc(revenue_aud, 0.5) OVER (PARTITION BY store_id, year(full_date)) AS median_revenue FROM days
)
SELECT *,
    (quantile_disc(abs(revenue_aud - median_revenue), 0.5) OVER (PARTITION BY store_id, year(full_date)))::DECIMAL(22,2)
        AS median_deviation,
    if(revenue_aud > median_revenue, 'high', 'low') AS direction
FROM centred
QUALIFY median_deviation > 0 AND abs(revenue_aud - median_revenue) > 5 * median_deviation
